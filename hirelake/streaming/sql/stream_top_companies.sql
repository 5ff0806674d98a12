SELECT row_number() OVER (ORDER BY count(DISTINCT id) DESC, company NULLS LAST)::INT AS place,
    company, count(DISTINCT id) AS job_count
FROM staged
WHERE id IS NOT NULL
GROUP BY company
QUALIFY place <= 5
