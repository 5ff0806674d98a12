SELECT tag, count(*) AS job_count, count(DISTINCT company) AS company_count,
    count(pay) AS paid_count, avg(pay) AS average_salary
FROM (SELECT unnest(tags) AS tag, company, pay FROM postings)
GROUP BY tag
