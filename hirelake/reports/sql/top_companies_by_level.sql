SELECT level,
    row_number() OVER (PARTITION BY level ORDER BY count(*) DESC, company NULLS LAST)::INT AS place,
    company, count(*) AS job_count, count(*) / sum(count(*)) OVER (PARTITION BY level) AS job_share
FROM stored_postings
GROUP BY level, company
QUALIFY place <= 5
