SELECT feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS calls,
    count(*) FILTER (http_status IS NULL) AS no_response,
    count(*) FILTER (http_status >= 400) AS http_errors,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM calls
GROUP BY ALL
