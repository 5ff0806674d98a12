SELECT DISTINCT staged.*,
    CASE WHEN staged.id IS NULL THEN 'null_id' ELSE 'conflicting_rows' END AS reason
FROM staged
ANTI JOIN stored_postings USING (id)
LEFT JOIN (SELECT * FROM first_loaded WHERE origin = 'staged') supply ON supply.id = staged.id
WHERE supply.id IS NULL
    OR (staged.run_date, staged.feed = 'array') < (supply.run_date, supply.feed = 'array')
