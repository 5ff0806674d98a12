SELECT a.id AS array_id, e.id AS envelope_id, (a.date_posted - e.date_posted)::INT AS days_apart,
    a.id = e.id AS same_id
FROM first_on_feed a
JOIN first_on_feed e
    ON lower(trim(a.company, ' ')) = lower(trim(e.company, ' '))
    AND trim(a.job_title, ' ') = trim(e.job_title, ' ')
    AND trim(a.location, ' ') IS NOT DISTINCT FROM trim(e.location, ' ')
WHERE a.feed = 'array' AND e.feed = 'envelope' AND abs(days_apart) <= 7
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY abs(days_apart), e.id) = 1
