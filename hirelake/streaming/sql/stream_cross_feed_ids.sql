WITH listed AS (SELECT DISTINCT feed, id, run_date FROM staged)
SELECT id, e.run_date AS envelope_date, a.run_date AS array_date
FROM listed e JOIN listed a USING (id)
WHERE e.feed = 'envelope' AND a.feed = 'array' AND abs(e.run_date - a.run_date) <= 1
