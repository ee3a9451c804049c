-- Runs of consecutive sighting days per job (a day counted once).
WITH {star},
days AS (SELECT DISTINCT job_key, extraction_date_day AS d FROM fact),
flagged AS (
    SELECT job_key, d,
           CASE WHEN date_diff('day', lag(d) OVER (PARTITION BY job_key ORDER BY d), d) = 1 THEN 0 ELSE 1 END AS s
    FROM days
),
numbered AS (
    SELECT job_key, d, CAST(sum(s) OVER (PARTITION BY job_key ORDER BY d) AS INTEGER) AS run_no FROM flagged
)
SELECT job_key, run_no, min(d) AS start_day, max(d) AS end_day,
       CAST(date_diff('day', min(d), max(d)) + 1 AS INTEGER) AS days
FROM numbered GROUP BY job_key, run_no
