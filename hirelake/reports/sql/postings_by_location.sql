SELECT nullif(trim(location, ' '), '') AS location, count(*) AS job_count,
    count(*) / sum(count(*)) OVER () AS job_share,
    count(*) FILTER (remote = 'yes') AS remote_count, median(pay) AS median_salary
FROM postings
GROUP BY 1
