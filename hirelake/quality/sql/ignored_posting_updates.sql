WITH latest AS (
    SELECT * FROM settled WHERE origin = 'staged'
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY run_date DESC) = 1
)
SELECT feed, id, run_date,
    concat_ws(',',
        CASE WHEN l.date_posted IS DISTINCT FROM s.date_posted THEN 'date_posted' END,
        CASE WHEN l.salary_min IS DISTINCT FROM s.salary_min THEN 'salary_min' END,
        CASE WHEN l.salary_max IS DISTINCT FROM s.salary_max THEN 'salary_max' END,
        CASE WHEN l.job_industry IS DISTINCT FROM s.job_industry THEN 'job_industry' END,
        CASE WHEN l.job_title IS DISTINCT FROM s.job_title THEN 'job_title' END,
        CASE WHEN l.company IS DISTINCT FROM s.company THEN 'company' END,
        CASE WHEN l.location IS DISTINCT FROM s.location THEN 'location' END
    ) AS changed_fields,
    s.average_salary AS stored_average, l.average_salary AS latest_average
FROM latest l JOIN stored_postings s USING (id)
WHERE changed_fields <> ''
