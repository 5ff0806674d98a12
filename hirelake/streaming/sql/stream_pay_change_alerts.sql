WITH sightings AS (
    SELECT feed, id, run_date, salary_min, salary_max
    FROM cleaned
    WHERE origin = 'staged' AND id IS NOT NULL AND salary_min IS NOT NULL AND salary_max IS NOT NULL
    GROUP BY feed, id, run_date, salary_min, salary_max
    QUALIFY count(*) OVER (PARTITION BY feed, id, run_date) = 1
)
SELECT feed, id, run_date,
    lag(salary_min) OVER in_order AS old_min, lag(salary_max) OVER in_order AS old_max,
    salary_min AS new_min, salary_max AS new_max
FROM sightings
WINDOW in_order AS (PARTITION BY feed, id ORDER BY run_date)
QUALIFY old_min <> new_min OR old_max <> new_max
