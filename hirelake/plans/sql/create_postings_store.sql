WITH counted AS (
    SELECT count(*) AS row_count, [
        count(id), count(date_posted), count(salary_min), count(average_salary), count(salary_max),
        count(job_industry), count(level), count(remote), count(job_title), count(company),
        count(location)] AS filled
    FROM stored_postings
)
SELECT column_name, ordinal::INT AS ordinal,
    CASE
        WHEN column_name = 'date_posted' THEN 'date'
        WHEN column_name LIKE '%salary%' THEN 'double'
        ELSE 'string'
    END AS data_type,
    column_name IN ('id', 'level', 'remote') AS required,
    row_count, row_count - filled[ordinal] AS null_count
FROM counted, unnest([
    'id', 'date_posted', 'salary_min', 'average_salary', 'salary_max', 'job_industry', 'level',
    'remote', 'job_title', 'company', 'location']) WITH ORDINALITY AS names(column_name, ordinal)
