WITH fetched AS (
    SELECT feed, run_date, bool_or(outcome IN ('ok', 'empty')) AS restaged,
        count(*) FILTER (outcome NOT IN ('ok', 'empty')) AS bad
    FROM payload_outcomes
    GROUP BY feed, run_date
),
snapshot_rows AS (
    SELECT * FROM staged ANTI JOIN (FROM fetched WHERE restaged) USING (feed, run_date)
    UNION ALL BY NAME
    SELECT * EXCLUDE (endpoint_id, fetched_at) FROM landed
),
suppliers AS (
    SELECT feed, run_date, id
    FROM (SELECT DISTINCT * FROM snapshot_rows WHERE id IS NOT NULL) ANTI JOIN stored_postings USING (id)
    GROUP BY feed, run_date, id
    HAVING count(*) = 1
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date, feed = 'array') = 1
),
calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM (SELECT run_date FROM staged UNION ALL SELECT run_date FROM calls)
)
SELECT feed, run_date,
    CASE WHEN restaged OR listed > 0 THEN 'loaded' WHEN bad > 0 THEN 'fetch_failed' ELSE 'missing' END AS status,
    coalesce(bad, 0) AS bad_payloads, coalesce(listed, 0) AS staged_rows, coalesce(added, 0) AS inserted_rows,
    (SELECT count(*) FROM stored_postings)
        + (sum(coalesce(added, 0)) OVER (ORDER BY run_date, feed = 'array'))::BIGINT AS store_rows
FROM (SELECT unnest(['envelope', 'array']) AS feed, run_date FROM calendar)
LEFT JOIN fetched USING (feed, run_date)
LEFT JOIN (SELECT feed, run_date, count(*) AS listed FROM snapshot_rows GROUP BY ALL) USING (feed, run_date)
LEFT JOIN (SELECT feed, run_date, count(*) AS added FROM suppliers GROUP BY ALL) USING (feed, run_date)
