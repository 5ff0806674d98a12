SELECT id, position_title AS jobtitle, date_posted AS pubdate, company AS companyname,
    location AS jobgeo, tags AS jobindustry, salary_min AS annualsalarymin,
    salary_max AS annualsalarymax, run_date
FROM landed
WHERE feed = 'envelope'
