-- Raw listing rows breaking a validation rule, one row per broken rule.
WITH {star},
checked AS (
    SELECT id, ext_ts AS extraction_time_utc, salary_min, salary_max,
           CASE WHEN regexp_matches(created, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$')
                THEN TRY_CAST(regexp_replace(replace(created, 'T', ' '), 'Z$', '') AS TIMESTAMP) END AS created_at,
           regexp_extract(company, '(?s)display_name=(.*),', 1) AS company
    FROM listing_raw
)
SELECT id, extraction_time_utc, reason FROM (
    SELECT id, extraction_time_utc, 'created_unreadable' AS reason FROM checked WHERE created_at IS NULL
    UNION ALL
    SELECT id, extraction_time_utc, 'created_out_of_calendar' FROM checked
    WHERE created_at IS NOT NULL AND CAST(created_at AS DATE) NOT BETWEEN DATE '2020-01-01' AND DATE '2034-12-31'
    UNION ALL
    SELECT id, extraction_time_utc, 'created_after_extraction' FROM checked
    WHERE created_at IS NOT NULL AND created_at > extraction_time_utc
    UNION ALL
    SELECT id, extraction_time_utc, 'salary_min_above_max' FROM checked
    WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min > salary_max
    UNION ALL
    SELECT id, extraction_time_utc, 'no_company' FROM checked WHERE company IS NULL OR company = ''
)
