SELECT * FROM stored_postings
UNION ALL
SELECT * EXCLUDE (origin, feed, run_date) FROM inserted WHERE origin = 'staged'
