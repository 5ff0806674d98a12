WITH latest AS (
    SELECT * FROM calls
    QUALIFY row_number() OVER (
        PARTITION BY endpoint_id ORDER BY fetched_at DESC, payload_id DESC, feed = 'array') = 1
)
SELECT endpoint_id, url, http_status,
    CASE WHEN http_status < 400 THEN body END AS body,
    CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error' END AS error
FROM feed_endpoints LEFT JOIN latest USING (endpoint_id)
