WITH tried AS (
    SELECT o.feed, o.payload_id, o.run_date, e.url, o.outcome AS first_outcome,
        coalesce(a.outcome, 'no_response') AS retry_outcome,
        if(o.outcome = 'ok', len(o.records), 0) AS own_rows,
        if(a.outcome = 'ok', len(a.records), 0) AS recovered_rows
    FROM payload_outcomes o
    LEFT JOIN feed_endpoints e USING (endpoint_id)
    LEFT JOIN response_outcomes a ON a.is_retry AND a.feed = o.feed AND a.payload_id = o.payload_id
        AND e.url IS NOT NULL AND o.outcome NOT IN ('ok', 'empty')
)
SELECT * EXCLUDE (own_rows),
    bool_or(retry_outcome IN ('ok', 'empty')) OVER feed_day AS restaged,
    (sum(own_rows + recovered_rows) OVER feed_day)::BIGINT AS snapshot_rows
FROM tried
WINDOW feed_day AS (PARTITION BY feed, run_date)
QUALIFY first_outcome NOT IN ('ok', 'empty')
