WITH latest AS (
    SELECT * EXCLUDE (origin, feed, run_date, sent) FROM settled WHERE origin = 'staged'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, feed = 'array') = 1
),
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM stored_postings)
SELECT *, CASE WHEN id IN (SELECT id FROM stored_postings) THEN 'updated' ELSE 'inserted' END AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored_postings ANTI JOIN changed USING (id)
