SELECT level, count(*) AS job_count, min(salary_min) AS salary_min, min(salary_max) AS salary_max,
    avg(average_salary) AS average_salary
FROM stored_postings
GROUP BY level
