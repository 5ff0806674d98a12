SELECT id, lag(id) OVER vacancy AS previous_id,
    (date_posted - lag(date_posted) OVER vacancy)::INT AS days_since,
    pay / lag(pay) OVER vacancy AS pay_ratio
FROM postings
WHERE company IS NOT NULL AND job_title IS NOT NULL AND date_posted IS NOT NULL
WINDOW vacancy AS (PARTITION BY company, job_title, location ORDER BY date_posted, id)
QUALIFY previous_id IS NOT NULL
