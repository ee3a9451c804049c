-- Share of a category's openings on its latest day that show a salary.
WITH {star},
rows_ AS (
    SELECT c.category_description, f.extraction_date_day AS d, f.salary_max
    FROM fact f LEFT JOIN dim_category c ON c.category_key = f.category_key
),
marked AS (SELECT *, max(d) OVER (PARTITION BY category_description) AS l FROM rows_)
SELECT category_description, CAST(count(*) AS BIGINT) AS job_openings, CAST(count(salary_max) AS BIGINT) AS jobs_with_salary,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(salary_max) / count(*) END AS salary_shown_share
FROM marked WHERE d = l GROUP BY category_description
