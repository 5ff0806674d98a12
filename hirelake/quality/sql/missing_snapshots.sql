WITH days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM staged
),
calendar AS (SELECT unnest(['envelope', 'array']) AS feed, run_date FROM days),
counts AS (SELECT feed, run_date, count(*) AS counted FROM staged GROUP BY ALL)
SELECT calendar.feed, calendar.run_date,
    CASE WHEN counts.run_date = calendar.run_date THEN counted ELSE 0 END AS row_count,
    row_count = 0 AS missing, counts.run_date AS last_staged
FROM calendar ASOF LEFT JOIN counts ON calendar.feed = counts.feed AND calendar.run_date >= counts.run_date
