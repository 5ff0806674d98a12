WITH seen AS (SELECT *, unnest(list_distinct(json_keys(record))) AS json_key FROM payload_records)
SELECT feed, json_key,
    CASE
        WHEN json_type(record, json_key) = 'VARCHAR' THEN 'string'
        WHEN json_type(record, json_key) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(record, json_key))
    END AS json_type,
    count(*) AS record_count, min(run_date) AS first_seen, max(run_date) AS last_seen,
    bool_or(list_contains(kept_keys, json_key)) AS extracted
FROM seen
GROUP BY ALL
