WITH lost AS (
    SELECT unnest([
        CASE WHEN salary_min IS NULL THEN sent.salary_min END,
        CASE WHEN salary_max IS NULL THEN sent.salary_max END
    ]) AS salary_text
    FROM typed
    WHERE origin = 'staged'
),
texts AS (
    SELECT salary_text, count(*) AS occurrences,
        lower(trim(salary_text, ' ')) AS folded,
        '[1-9]\d{0,2}(?:[,. ]\d{3})+' AS grouped,
        grouped || '|\d+(?:\.\d+)?k?' AS amount,
        regexp_full_match(folded, '[$€£]? ?(' || amount || ')( ?- ?[$€£]?(' || amount || '))? ?[$€£]?') AS readable
    FROM lost
    WHERE salary_text IS NOT NULL
    GROUP BY salary_text
)
SELECT salary_text, occurrences,
    amounts[1] * if(regexp_matches(folded, '^[^k]*-.*k') AND amounts[1] * 1000 <= amounts[-1], 1000, 1) AS low,
    amounts[-1] AS high,
    CASE WHEN readable THEN nullif(regexp_extract(salary_text, '[$€£]'), '') END AS currency
FROM (
    SELECT *, [
        try_cast(if(regexp_full_match(part, grouped), regexp_replace(part, '\D', '', 'g'), replace(part, 'k', 'e3')) AS DOUBLE)
        FOR part IN regexp_split_to_array(trim(folded, '$€£ '), ' ?- ?[$€£]?') IF readable
    ] AS amounts
    FROM texts
)
