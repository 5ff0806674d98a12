SELECT company, count(*) AS job_count, count(DISTINCT job_title) AS title_count,
    min(date_posted) AS first_posted, max(date_posted) AS last_posted,
    first(level ORDER BY at_level DESC, level) AS main_level,
    avg((remote = 'yes')::INT) AS remote_share, median(pay) AS median_salary
FROM (SELECT *, count(*) OVER (PARTITION BY company, level) AS at_level FROM postings)
WHERE company IS NOT NULL
GROUP BY company
