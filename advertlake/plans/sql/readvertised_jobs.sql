-- Data-engineer jobs with more than one run of consecutive days whose latest
-- run ends on the latest day of the whole fact; runs newest first.
WITH {star},
rows_ AS (
    SELECT f.job_key, f.extraction_date_day AS d, count(*) AS n
    FROM fact f JOIN dim_job_description j ON j.job_description_key = f.job_key
    WHERE lower(j.title) LIKE '%data%engineer'
    GROUP BY ALL
),
flagged AS (
    SELECT job_key, d,
           CASE WHEN n = 1 AND date_diff('day', lag(d) OVER (PARTITION BY job_key ORDER BY d), d) = 1 THEN 0 ELSE 1 END AS s
    FROM rows_
),
numbered AS (
    SELECT job_key, d, sum(s) OVER (PARTITION BY job_key ORDER BY d) AS run_no
    FROM flagged
),
runs AS (
    SELECT job_key, run_no, min(d) AS start_day, max(d) AS end_day FROM numbered GROUP BY job_key, run_no
),
per_job AS (
    SELECT job_key, count(*) AS n, max(end_day) AS last_end,
           string_agg('start: ' || strftime(start_day, '%Y-%m-%d') || ', end: ' || strftime(end_day, '%Y-%m-%d'),
                      chr(10) ORDER BY end_day DESC, start_day DESC) AS details
    FROM runs GROUP BY job_key
)
SELECT p.job_key, j.title, p.details
FROM per_job p JOIN dim_job_description j ON j.job_description_key = p.job_key
WHERE p.n > 1 AND p.last_end = (SELECT max(extraction_date_day) FROM fact)
