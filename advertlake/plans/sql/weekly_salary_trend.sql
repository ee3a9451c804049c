-- Weekly median salary_max of live jobs per category.
WITH {star},
rows_ AS (
    SELECT f.*, CAST(date_trunc('week', f.extraction_date_day) AS DATE) AS week_start FROM fact f
),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY week_start, job_key
                                     ORDER BY extraction_date_day DESC, salary_max DESC NULLS LAST) AS rn
        FROM rows_) WHERE rn = 1
)
SELECT n.week_start, c.category_description, CAST(count(*) AS BIGINT) AS jobs,
       median(CAST(n.salary_max AS DOUBLE)) AS median_salary_max
FROM newest n LEFT JOIN dim_category c ON c.category_key = n.category_key
WHERE n.salary_max > 0
GROUP BY n.week_start, c.category_description
