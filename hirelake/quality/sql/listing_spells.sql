WITH numbered AS (
    SELECT DISTINCT feed, id, run_date,
        dense_rank() OVER (PARTITION BY feed ORDER BY run_date)
            - dense_rank() OVER (PARTITION BY feed, id ORDER BY run_date) AS island,
        max(run_date) OVER (PARTITION BY feed) AS latest
    FROM staged
)
SELECT feed, id, row_number() OVER (PARTITION BY feed, id ORDER BY island)::INT AS spell,
    min(run_date) AS first_seen, max(run_date) AS last_seen, count(*) AS snapshots,
    last_seen = latest AS still_listed
FROM numbered
WHERE id IS NOT NULL
GROUP BY feed, id, island, latest
