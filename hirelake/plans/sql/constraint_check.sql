SELECT feed, run_date, id, CASE WHEN id IS NULL THEN 'null_id' ELSE 'duplicate_id' END AS violation
FROM staged ANTI JOIN stored_postings USING (id)
QUALIFY id IS NULL OR count(*) OVER (PARTITION BY feed, run_date, id) > 1
