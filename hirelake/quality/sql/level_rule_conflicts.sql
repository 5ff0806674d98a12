WITH titles AS (SELECT lower(position_title) AS job_title, count(*) AS row_count FROM staged GROUP BY ALL),
matched AS (
    SELECT *,
        [k FOR k IN ['junior', 'intern', 'senior', 'lead', 'manager', 'director', 'chief', 'board member']
            IF contains(job_title, k)] AS anywhere
    FROM titles
)
SELECT job_title, array_to_string(anywhere, ',') AS keywords,
    replace(anywhere[1], 'chief', 'c-level') AS level,
    coalesce(replace(
        [k FOR k IN anywhere IF regexp_matches(job_title, '(^|[^a-z])' || k || '($|[^a-z])')][1],
        'chief', 'c-level'), 'unknown') AS whole_word_level,
    row_count
FROM matched
WHERE len(anywhere) > 1 OR level <> whole_word_level
