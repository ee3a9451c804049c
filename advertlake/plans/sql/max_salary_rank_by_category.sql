-- Highest salary percent rank among each category's jobs.
WITH {star},
today AS (
    SELECT job_key, salary_max FROM fact
    WHERE extraction_date_day = (SELECT max(extraction_date_day) FROM fact) AND salary_max > 0
),
ranks AS (SELECT job_key, percent_rank() OVER (ORDER BY salary_max) AS pct_rank FROM today),
cats AS (
    SELECT DISTINCT f.job_key, c.category_description FROM fact f LEFT JOIN dim_category c ON c.category_key = f.category_key
)
SELECT c.category_description, max(r.pct_rank) AS max_pct_rank
FROM cats c LEFT JOIN ranks r ON r.job_key = c.job_key
GROUP BY c.category_description
