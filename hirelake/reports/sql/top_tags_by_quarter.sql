WITH quarterly AS (
    SELECT date_trunc('quarter', date_posted)::DATE AS quarter_start, tags,
        count(*) OVER (PARTITION BY quarter_start) AS total
    FROM postings
    WHERE date_posted IS NOT NULL
),
counts AS (
    SELECT quarter_start, total, tag, count(*) AS job_count
    FROM (SELECT *, unnest(tags) AS tag FROM quarterly)
    GROUP BY ALL
)
SELECT c.quarter_start,
    row_number() OVER (PARTITION BY c.quarter_start ORDER BY c.job_count DESC, c.tag)::INT AS place,
    c.tag, c.job_count, c.job_count / c.total AS job_share, coalesce(b.job_count, 0) AS previous_count
FROM counts c
LEFT JOIN counts b ON b.tag = c.tag AND b.quarter_start + INTERVAL 3 MONTH = c.quarter_start
QUALIFY place <= 10
