SELECT grouping(level, remote, posted_year)::INT AS rolled_up, level, remote, posted_year,
    count(*) AS job_count, count(DISTINCT company) AS company_count,
    avg(average_salary) AS average_salary
FROM (SELECT *, year(date_posted)::INT AS posted_year FROM stored_postings)
GROUP BY CUBE (level, remote, posted_year)
HAVING count(*) > 0
