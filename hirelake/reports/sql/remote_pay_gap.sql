WITH centred AS (
    SELECT level, job_title, remote = 'yes' AS is_remote,
        is_remote::INT - avg(is_remote::INT) OVER title AS flag,
        ln(average_salary) - avg(ln(average_salary)) OVER title AS log_pay
    FROM stored_postings
    WHERE average_salary BETWEEN 10000 AND 1000000 AND job_title IS NOT NULL
    WINDOW title AS (PARTITION BY level, job_title)
)
SELECT level, count(DISTINCT job_title) AS title_count,
    count(*) FILTER (is_remote) AS remote_count,
    count(*) FILTER (NOT is_remote) AS other_count,
    exp(sum(flag * log_pay) / sum(flag * flag)) AS pay_ratio
FROM centred
WHERE flag <> 0
GROUP BY level
