WITH periods AS (
    SELECT feed, min(run_date) AS first_day, max(run_date) AS last_day FROM staged GROUP BY feed
),
lives AS (
    SELECT feed, max(run_date) - min(run_date) + 1 AS days_listed, max(run_date) < last_day AS delisted
    FROM staged JOIN periods USING (feed)
    WHERE id IS NOT NULL
    GROUP BY feed, id, first_day, last_day
    HAVING min(run_date) > first_day
),
steps AS (
    SELECT feed, days_listed,
        (SELECT count(*) FROM lives o WHERE o.feed = l.feed
            AND (o.days_listed > l.days_listed OR o.days_listed = l.days_listed AND o.delisted)) AS at_risk,
        count(*) FILTER (delisted) AS delisted
    FROM lives l
    GROUP BY feed, days_listed
)
SELECT *, product(1 - delisted / greatest(at_risk, 1)) OVER (PARTITION BY feed ORDER BY days_listed) AS surviving_share
FROM steps
