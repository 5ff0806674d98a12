SELECT feed, run_date, count(*) AS row_count,
    count(*) FILTER (job_title IS NULL) AS no_title,
    count(*) FILTER (company IS NULL) AS no_company,
    count(*) FILTER (sent.date_posted IS NULL) AS no_date,
    count(sent.date_posted) - count(date_posted) AS unreadable_date,
    count(*) FILTER (sent.salary_min IS NOT NULL AND salary_min IS NULL
        OR sent.salary_max IS NOT NULL AND salary_max IS NULL) AS unreadable_salary,
    count(*) FILTER (salary_min = 0 OR salary_max = 0) AS zero_salary,
    count(*) FILTER (salary_min > salary_max) AS inverted_salary,
    count(*) FILTER (level = 'unknown') AS unknown_level
FROM cleaned
WHERE origin = 'staged'
GROUP BY feed, run_date
