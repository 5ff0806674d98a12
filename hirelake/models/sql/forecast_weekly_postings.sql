WITH history AS (
    SELECT level, (date_posted - DATE '2023-01-02') // 7 AS week, count(*) AS jobs
    FROM stored_postings
    WHERE date_posted BETWEEN DATE '2023-01-02' AND DATE '2025-03-30'
    GROUP BY ALL
),
calendar AS (SELECT level, unnest(range(117)) AS week FROM (SELECT DISTINCT level FROM history)),
lines AS (
    SELECT level, sum(jobs)::BIGINT AS history_count,
        regr_slope(coalesce(jobs, 0), week) AS slope,
        regr_intercept(coalesce(jobs, 0), week) AS intercept
    FROM calendar LEFT JOIN history USING (level, week)
    GROUP BY level
)
SELECT level, DATE '2023-01-02' + 7 * week::INT AS week_start,
    greatest(intercept + slope * week, 0) AS forecast, history_count
FROM (SELECT *, unnest(range(117, 125)) AS week FROM lines)
