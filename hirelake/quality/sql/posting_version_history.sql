WITH edits AS (
    SELECT feed, id, run_date, sent FROM settled WHERE origin = 'staged'
    QUALIFY sent IS DISTINCT FROM lag(sent) OVER (PARTITION BY feed, id ORDER BY run_date)
)
SELECT feed, id, row_number() OVER in_order::INT AS version, run_date AS valid_from,
    lead(run_date) OVER in_order AS valid_to, sent.*
FROM edits
WINDOW in_order AS (PARTITION BY feed, id ORDER BY run_date)
