SELECT row_number() OVER (ORDER BY count(*) DESC, company NULLS LAST)::INT AS place, company,
    count(*) AS job_count
FROM stored_postings
GROUP BY company
QUALIFY place <= 5
ORDER BY place
