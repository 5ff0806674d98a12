WITH variants AS (SELECT *, count(*) AS copies FROM staged GROUP BY ALL),
fates AS (
    SELECT v.feed, v.run_date, copies,
        CASE
            WHEN v.id IS NULL THEN 'null_id'
            WHEN v.id IN (SELECT id FROM stored_postings) OR i.run_date < v.run_date
                OR i.run_date = v.run_date AND i.feed = 'envelope' AND v.feed = 'array' THEN 'known'
            WHEN count(*) OVER (PARTITION BY v.feed, v.run_date, v.id) > 1 THEN 'conflict'
            ELSE 'inserted'
        END AS fate
    FROM variants v LEFT JOIN inserted i ON i.id = v.id AND i.origin = 'staged'
)
SELECT feed, run_date, sum(copies)::BIGINT AS staged_rows, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (fate = 'null_id') AS null_id_rows,
    count(*) FILTER (fate = 'known') AS known_rows,
    count(*) FILTER (fate = 'conflict') AS conflict_rows,
    count(*) FILTER (fate = 'inserted') AS inserted_rows
FROM fates
GROUP BY feed, run_date
