-- The steps from the tables to loadable postings that many statements share.
-- `origin` tells the rows of the staged tables from those decoded from the landed payloads.
WITH calls AS (
    SELECT DISTINCT 'envelope' AS feed, * FROM envelope_payloads
    UNION ALL BY NAME
    SELECT DISTINCT 'array' AS feed, * FROM array_payloads
),
responses AS (
    SELECT false AS is_retry, * FROM calls
    UNION ALL BY NAME
    SELECT DISTINCT true AS is_retry, 'envelope' AS feed, * FROM envelope_retries
    UNION ALL BY NAME
    SELECT DISTINCT true AS is_retry, 'array' AS feed, * FROM array_retries
),
response_arrays AS (
    SELECT *,
        CASE WHEN json_valid(body) THEN body::JSON END AS document,
        CASE WHEN feed = 'envelope' THEN document -> '$.jobs' ELSE document END AS elements,
        (elements -> '$[*]')[CASE WHEN feed = 'envelope' THEN 1 ELSE 2 END:] AS records
    FROM responses
),
response_outcomes AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(elements) IS DISTINCT FROM 'ARRAY' THEN 'wrong_shape'
            WHEN len([r FOR r IN records IF json_type(r) IS DISTINCT FROM 'OBJECT']) > 0
                THEN 'bad_record'
            WHEN len(records) = 0 THEN 'empty'
            ELSE 'ok'
        END AS outcome,
        CASE feed
            WHEN 'envelope' THEN ['id', 'jobTitle', 'pubDate', 'companyName', 'jobGeo',
                                  'jobIndustry', 'annualSalaryMin', 'annualSalaryMax']
            ELSE ['id', 'position', 'date', 'company', 'location', 'tags', 'salary_min', 'salary_max']
        END AS kept_keys
    FROM response_arrays
),
payload_outcomes AS (SELECT * EXCLUDE (is_retry) FROM response_outcomes WHERE NOT is_retry),
payload_records AS (
    SELECT feed, payload_id, endpoint_id, run_date, fetched_at, kept_keys, unnest(records) AS record
    FROM payload_outcomes
    WHERE outcome = 'ok'
),
landed AS (
    SELECT feed, run_date, endpoint_id, fetched_at,
        nullif(record ->> kept_keys[1], '') AS id,
        nullif(record ->> kept_keys[2], '') AS position_title,
        nullif(record ->> kept_keys[3], '') AS date_posted,
        nullif(record ->> kept_keys[4], '') AS company,
        nullif(record ->> kept_keys[5], '') AS location,
        CASE json_type(record -> kept_keys[6])
            WHEN 'ARRAY' THEN concat('[', array_to_string(
                [coalesce('''' || t || '''', 'None') FOR t IN ((record -> kept_keys[6]) ->> '$[*]')],
                ', '), ']')
            ELSE nullif(record ->> kept_keys[6], '')
        END AS tags,
        nullif(record ->> kept_keys[7], '') AS salary_min,
        nullif(record ->> kept_keys[8], '') AS salary_max
    FROM payload_records
),
staged AS (
    SELECT feed, run_date, nullif(COLUMNS(* EXCLUDE (feed, run_date)), '') AS "\0"
    FROM (SELECT 'array' AS feed, * FROM array_staged UNION ALL SELECT 'envelope', * FROM envelope_staged)
),
listings AS NOT MATERIALIZED (
    SELECT 'staged' AS origin, * FROM staged
    UNION ALL BY NAME
    SELECT 'landed' AS origin, * EXCLUDE (endpoint_id, fetched_at) FROM landed
),
typed AS NOT MATERIALIZED (
    SELECT origin, feed, run_date, id, company,
        struct_pack(position_title, date_posted, company, location, tags, salary_min, salary_max) AS sent,
        CASE
            WHEN feed = 'envelope' AND regexp_matches(trim(date_posted, ' '), '^\d{4}-\d\d-\d\d($|T| )')
                THEN try_cast(left(trim(date_posted, ' '), 10) AS DATE)
            WHEN feed = 'array'
                AND regexp_full_match(date_posted, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(try_strptime(
                    replace(date_posted, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')))::DATE
        END AS date_posted,
        CASE WHEN regexp_full_match(COLUMNS('salary_m..'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(COLUMNS('salary_m..') AS DOUBLE)
        END AS "\0",
        regexp_replace(lower(replace(trim(tags, ' '), '&', '&amp;')), '[\[\]'']', '', 'g') AS job_industry,
        lower(position_title) AS job_title,
        lower(location) AS location
    FROM listings
),
cleaned AS NOT MATERIALIZED (
    SELECT id, date_posted, salary_min, (salary_min + salary_max) / 2 AS average_salary, salary_max,
        job_industry,
        coalesce(replace([k FOR k IN ['junior', 'intern', 'senior', 'lead', 'manager', 'director',
            'chief', 'board member'] IF contains(job_title, k)][1], 'chief', 'c-level'), 'unknown') AS level,
        CASE WHEN contains(location, 'remote') THEN 'yes' ELSE 'no' END AS remote,
        job_title, company, location, origin, feed, run_date, sent
    FROM typed
),
-- The rows that have an id, and no differing row beside them in their snapshot.
settled AS NOT MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT * FROM cleaned WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY origin, feed, run_date, id) = 1
),
first_on_feed AS (
    SELECT * FROM settled WHERE origin = 'staged'
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY run_date) = 1
),
first_loaded AS NOT MATERIALIZED (
    SELECT * EXCLUDE (sent) FROM settled
    QUALIFY row_number() OVER (PARTITION BY origin, id ORDER BY run_date, feed = 'array') = 1
),
inserted AS NOT MATERIALIZED (
    SELECT * FROM first_loaded ANTI JOIN stored_postings USING (id)
),
-- What each feed would insert if it were the only one.
inserted_alone AS NOT MATERIALIZED (
    SELECT * EXCLUDE (sent, run_date) FROM settled ANTI JOIN stored_postings USING (id)
    QUALIFY row_number() OVER (PARTITION BY origin, feed, id ORDER BY run_date) = 1
),
postings AS (
    SELECT *,
        CASE WHEN isfinite(average_salary) AND average_salary > 0 THEN average_salary END AS pay,
        list_distinct([trim(t, ' ') FOR t IN string_split(job_industry, ',') IF trim(t, ' ') <> '']) AS tags
    FROM stored_postings
)
