WITH delivered AS (
    SELECT id, list(DISTINCT endpoint_id) AS sources, id NOT IN (SELECT id FROM stored_postings) AS unseen
    FROM landed
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT endpoint_id, feed, url,
    (SELECT count(*) FROM calls c WHERE c.endpoint_id = e.endpoint_id) AS calls,
    (SELECT count(*) FROM payload_outcomes c
        WHERE c.endpoint_id = e.endpoint_id AND outcome NOT IN ('ok', 'empty')) AS bad_calls,
    (SELECT count(*) FROM landed r WHERE r.endpoint_id = e.endpoint_id) AS records,
    count(id) AS distinct_ids,
    count(id) FILTER (unseen) AS new_ids,
    count(id) FILTER (unseen AND len(sources) = 1) AS exclusive_ids
FROM (FROM feed_endpoints FULL JOIN (SELECT DISTINCT endpoint_id FROM calls) USING (endpoint_id)) e
LEFT JOIN (SELECT *, unnest(sources) AS endpoint_id FROM delivered) USING (endpoint_id)
GROUP BY endpoint_id, feed, url
