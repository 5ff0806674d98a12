SELECT d.date_posted, count(*) FILTER (p.date_posted = d.date_posted) AS job_count,
    count(*) AS jobs_28d, count(DISTINCT company) AS companies_28d
FROM (SELECT DISTINCT date_posted FROM stored_postings) d
JOIN stored_postings p ON p.date_posted BETWEEN d.date_posted - 27 AND d.date_posted
GROUP BY d.date_posted
