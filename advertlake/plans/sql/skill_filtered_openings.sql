-- Openings and salary measures per category on its latest day, over fact rows
-- of jobs asking for python.
WITH {star},
kept AS (
    SELECT f.*, c.category_description FROM fact f LEFT JOIN dim_category c ON c.category_key = f.category_key
    WHERE f.job_key IN (SELECT b.job_key FROM bridge b JOIN dim_skill k ON k.skill_key = b.skill_key
                        WHERE k.skill = 'python')
),
marked AS (SELECT *, max(extraction_date_day) OVER (PARTITION BY category_description) AS l FROM kept)
SELECT category_description, max(l) AS updated_date, CAST(count(*) AS BIGINT) AS job_openings,
       CAST(count(salary_max) AS BIGINT) AS jobs_with_salary, median(CAST(salary_max AS DOUBLE)) AS median_max_salary
FROM marked WHERE extraction_date_day = l GROUP BY category_description
