WITH compared AS (
    SELECT id, count(c.id) AS copy_rows, count(s.id) > 0 AS is_stored,
        concat_ws(',',
            any_value('date_posted') FILTER (s.date_posted IS DISTINCT FROM c.date_posted),
            any_value('salary_min') FILTER (s.salary_min IS DISTINCT FROM c.salary_min),
            any_value('average_salary') FILTER (s.average_salary IS DISTINCT FROM c.average_salary),
            any_value('salary_max') FILTER (s.salary_max IS DISTINCT FROM c.salary_max),
            any_value('job_industry') FILTER (s.job_industry IS DISTINCT FROM c.job_industry),
            any_value('level') FILTER (s.level IS DISTINCT FROM c.level),
            any_value('remote') FILTER (s.remote IS DISTINCT FROM c.remote),
            any_value('job_title') FILTER (s.job_title IS DISTINCT FROM c.job_title),
            any_value('company') FILTER (s.company IS DISTINCT FROM c.company),
            any_value('location') FILTER (s.location IS DISTINCT FROM c.location)
        ) AS changed
    FROM stored_postings s FULL JOIN copied_postings c USING (id)
    GROUP BY id
)
SELECT id,
    CASE
        WHEN copy_rows = 0 THEN 'missing_in_copy'
        WHEN NOT is_stored THEN 'missing_in_store'
        WHEN changed <> '' THEN 'differs'
        WHEN copy_rows > 1 THEN 'repeated'
    END AS status,
    copy_rows,
    CASE WHEN status = 'differs' THEN changed END AS changed_fields
FROM compared
WHERE status IS NOT NULL
