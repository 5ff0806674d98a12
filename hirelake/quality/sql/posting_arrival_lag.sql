WITH lags AS (
    SELECT feed, (run_date - date_posted)::INT AS lag_days,
        cume_dist() OVER (PARTITION BY feed, date_posted IS NULL ORDER BY lag_days) AS share
    FROM first_on_feed
)
SELECT feed, lag_days, count(*) AS job_count,
    max(share) FILTER (lag_days IS NOT NULL) AS cumulative_share
FROM lags
GROUP BY feed, lag_days
