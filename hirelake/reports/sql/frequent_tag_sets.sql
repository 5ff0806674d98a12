WITH RECURSIVE tagged AS (SELECT id, unnest(tags) AS tag FROM postings),
common AS (SELECT * FROM tagged QUALIFY count(*) OVER (PARTITION BY tag) >= 5),
sets AS (
    SELECT id, tag AS tag_set, tag AS last_tag, 1 AS set_size FROM common
    UNION ALL
    SELECT id, tag_set || ',' || tag, tag, set_size + 1
    FROM sets JOIN common USING (id)
    WHERE tag > last_tag AND set_size < 4
)
SELECT tag_set, set_size, count(*) AS job_count,
    count(*) / (SELECT count(DISTINCT id) FROM tagged) AS job_share
FROM sets
WHERE set_size > 1
GROUP BY tag_set, set_size
HAVING count(*) >= 5 AND 1000 * count(*) >= (SELECT count(DISTINCT id) FROM tagged)
