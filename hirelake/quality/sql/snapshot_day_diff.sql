WITH days AS (
    SELECT feed, run_date, lag(run_date) OVER (PARTITION BY feed ORDER BY run_date) AS previous_date
    FROM staged
    GROUP BY feed, run_date
),
contents AS (
    SELECT feed, run_date AS listed_on, id, list(DISTINCT sent ORDER BY sent) AS content
    FROM cleaned
    WHERE origin = 'staged' AND id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT days.*, id,
        any_value(content) FILTER (listed_on = run_date) AS later,
        any_value(content) FILTER (listed_on = previous_date) AS earlier
    FROM days LEFT JOIN contents ON days.feed = contents.feed AND listed_on IN (run_date, previous_date)
    GROUP BY ALL
)
SELECT feed, run_date, previous_date,
    count(id) FILTER (earlier IS NULL) AS added,
    count(id) FILTER (later IS NULL) AS removed,
    count(later) FILTER (earlier IS NOT NULL AND later IS DISTINCT FROM earlier) AS changed,
    count(id) FILTER (later IS NOT DISTINCT FROM earlier) AS unchanged
FROM compared
GROUP BY ALL
