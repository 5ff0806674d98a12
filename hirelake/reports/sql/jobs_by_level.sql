SELECT level, count(*) AS job_count,
    list_position(['intern', 'junior', 'senior', 'director', 'manager', 'lead'], level) AS level_rank
FROM stored_postings
WHERE level_rank IS NOT NULL
GROUP BY level
ORDER BY level_rank
