SELECT id,
    level AS old_level,
    coalesce(replace([k FOR k IN ['junior', 'intern', 'senior', 'lead', 'manager', 'director', 'chief',
        'board member'] IF contains(lower(job_title), k)][1], 'chief', 'c-level'), 'unknown') AS new_level,
    remote AS old_remote,
    CASE WHEN contains(lower(location), 'remote') THEN 'yes' ELSE 'no' END AS new_remote,
    average_salary AS old_average,
    (salary_min + salary_max) / 2 AS new_average
FROM stored_postings
WHERE old_level <> new_level OR old_remote <> new_remote OR old_average IS DISTINCT FROM new_average
