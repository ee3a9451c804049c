-- Recent openings for python and sql that speak of the cloud.
WITH {star},
day AS (SELECT max(extraction_date_day) AS t FROM fact),
kept AS (
    SELECT f.*, row_number() OVER (PARTITION BY job_key ORDER BY ad_creation_date DESC, salary_max DESC NULLS LAST,
                                   salary_min DESC NULLS LAST) AS rn
    FROM fact f, day WHERE extraction_date_day = t AND ad_creation_date >= t - INTERVAL 30 DAY
      AND job_key IN (SELECT job_key FROM bridge WHERE skill_key = md5('python'))
      AND job_key IN (SELECT job_key FROM bridge WHERE skill_key = md5('sql'))
)
SELECT k.id, d.title, k.ad_creation_date, k.salary_min, k.salary_max
FROM kept k JOIN dim_job_description d ON d.job_description_key = k.job_key
WHERE rn = 1 AND regexp_matches(d.job_description, '(?i)(^|[^\p{L}\p{N}])cloud($|[^\p{L}\p{N}])')
