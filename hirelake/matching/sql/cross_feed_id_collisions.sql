SELECT id, e.run_date AS envelope_date, a.run_date AS array_date,
    e.sent.position_title AS envelope_title, a.sent.position_title AS array_title,
    CASE WHEN e.run_date <= a.run_date THEN 'envelope' ELSE 'array' END AS first_feed,
    trim(e.job_title, ' ') IS NOT DISTINCT FROM trim(a.job_title, ' ')
        AND lower(trim(e.company, ' ')) IS NOT DISTINCT FROM lower(trim(a.company, ' ')) AS same_posting
FROM first_on_feed e JOIN first_on_feed a USING (id)
WHERE e.feed = 'envelope' AND a.feed = 'array'
