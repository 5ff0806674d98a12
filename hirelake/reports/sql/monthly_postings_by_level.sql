WITH months AS (
    SELECT date_trunc('month', date_posted)::DATE AS month_start, level, count(*) AS job_count,
        avg((remote = 'yes')::INT) AS remote_share, avg(average_salary) AS average_salary
    FROM stored_postings
    WHERE date_posted IS NOT NULL
    GROUP BY ALL
)
SELECT m.month_start, m.level, m.job_count, m.job_count - coalesce(b.job_count, 0) AS count_change,
    m.remote_share, m.average_salary
FROM months m
LEFT JOIN months b ON b.level = m.level AND b.month_start + INTERVAL 1 MONTH = m.month_start
