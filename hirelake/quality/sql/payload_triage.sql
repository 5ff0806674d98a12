SELECT feed, payload_id, run_date, outcome,
    CASE WHEN outcome IN ('ok', 'empty') THEN len(records) END AS record_count
FROM payload_outcomes
