SELECT id, position_title, date_posted, company, location, tags, salary_min, salary_max, run_date
FROM landed
WHERE feed = 'array'
