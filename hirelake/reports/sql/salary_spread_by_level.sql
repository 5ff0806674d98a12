SELECT level, count(*) AS job_count, count(pay) AS paid_count,
    quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75,
    max(salary_max) FILTER (pay IS NOT NULL AND isfinite(salary_max)) AS highest_salary
FROM postings
GROUP BY level
