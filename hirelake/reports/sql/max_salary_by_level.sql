SELECT level, min(salary_max) AS salary_max, avg(average_salary) AS average_salary,
    coalesce(list_position(['intern', 'junior', 'senior', 'director', 'manager', 'lead'], level), 4)
        AS level_rank
FROM stored_postings
GROUP BY level
ORDER BY level_rank, level
