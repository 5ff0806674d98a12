SELECT coalesce(strftime(date_posted, '%Y-%m'), 'undated') AS posted_month, count(*) AS job_count,
    min(date_posted) AS first_date, max(date_posted) AS last_date,
    count(average_salary) AS salaried_count
FROM stored_postings
GROUP BY posted_month
