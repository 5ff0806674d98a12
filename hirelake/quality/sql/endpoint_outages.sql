WITH numbered AS (
    SELECT feed, endpoint_id, payload_id, fetched_at, coalesce(http_status >= 400, true) AS failed,
        lead(fetched_at) OVER in_order AS next_call,
        row_number() OVER in_order AS place,
        place - row_number() OVER (
            PARTITION BY feed, endpoint_id, failed ORDER BY fetched_at, payload_id) AS run
    FROM calls
    WINDOW in_order AS (PARTITION BY feed, endpoint_id ORDER BY fetched_at, payload_id)
)
SELECT numbered.feed, arg_min(payload_id, place) AS first_payload_id, endpoint_id, url,
    min(fetched_at) AS started_at, count(*) AS failed_calls,
    last(next_call ORDER BY place) AS recovered_at
FROM numbered LEFT JOIN feed_endpoints USING (endpoint_id)
WHERE failed
GROUP BY numbered.feed, endpoint_id, url, run
