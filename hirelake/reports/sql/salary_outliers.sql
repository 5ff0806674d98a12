SELECT id, level, average_salary, median(pay) OVER (PARTITION BY level) AS level_median,
    CASE WHEN pay > 5 * level_median THEN 'high' WHEN 5 * pay < level_median THEN 'low' END AS direction
FROM postings
QUALIFY direction IS NOT NULL
