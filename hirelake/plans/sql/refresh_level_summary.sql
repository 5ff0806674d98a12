WITH store AS (
    SELECT *, NULL::DATE AS loaded_on FROM stored_postings
    UNION ALL
    SELECT * EXCLUDE (origin, feed) FROM inserted WHERE origin = 'staged'
)
SELECT run_date, level, count(*) AS job_count, min(salary_min) AS salary_min,
    min(salary_max) AS salary_max, avg(average_salary) AS average_salary
FROM (SELECT DISTINCT run_date FROM staged) JOIN store ON loaded_on IS NULL OR loaded_on <= run_date
GROUP BY run_date, level
