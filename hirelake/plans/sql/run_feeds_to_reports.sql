WITH store AS (
    SELECT * FROM stored_postings
    UNION ALL
    SELECT * EXCLUDE (origin, feed, run_date) FROM inserted WHERE origin = 'landed'
),
levels AS (
    SELECT level, count(*) AS jobs, min(salary_min) AS lowest_floor,
        min(salary_max) AS lowest_ceiling, avg(average_salary) AS mean,
        list_position(['intern', 'junior', 'senior', 'director', 'manager', 'lead'], level) AS charted,
        row_number() OVER (ORDER BY coalesce(charted, 4), level)::INT AS place
    FROM store
    GROUP BY level
)
SELECT 'jobs_by_level' AS report, row_number() OVER (ORDER BY charted)::INT AS place,
    level AS label, jobs AS job_count, NULL::DOUBLE AS lowest_salary, NULL::DOUBLE AS average_salary
FROM levels
WHERE charted IS NOT NULL
UNION ALL
SELECT 'min_salary_by_level', place, level, NULL, lowest_floor, mean FROM levels
UNION ALL
SELECT 'max_salary_by_level', place, level, NULL, lowest_ceiling, mean FROM levels
UNION ALL
SELECT 'top_companies', row_number() OVER (ORDER BY count(*) DESC, company NULLS LAST)::INT AS place,
    company, count(*), NULL, NULL
FROM store
GROUP BY company
QUALIFY place <= 5
