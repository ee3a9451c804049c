-- Percent rank of salary_max among salaried rows on the latest fact day.
WITH {star},
today AS (
    SELECT id, job_key, salary_max FROM fact
    WHERE extraction_date_day = (SELECT max(extraction_date_day) FROM fact) AND salary_max > 0
)
SELECT id, job_key, salary_max, percent_rank() OVER (ORDER BY salary_max) AS pct_rank FROM today
