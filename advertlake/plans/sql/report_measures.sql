-- Report measures per category: third quarter of 2024, adverts created in July 2024, skill python.
WITH {star},
pair AS (
    SELECT DISTINCT b.job_key, b.skill_key FROM bridge b JOIN dim_job_description j ON j.job_description_key = b.job_key
    WHERE b.skill_key = md5('python') AND b.job_key IN (SELECT job_key FROM fact)
),
kept AS (
    SELECT f.*, c.category_description FROM fact f LEFT JOIN dim_category c ON c.category_key = f.category_key
    WHERE extraction_date_day BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
      AND ad_creation_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-31'
      AND job_key IN (SELECT job_key FROM bridge WHERE skill_key = md5('python'))
),
salaried AS (
    SELECT job_key, percent_rank() OVER (ORDER BY salary_max) AS pct_rank FROM fact
    WHERE salary_max > 0 AND extraction_date_day = (SELECT max(extraction_date_day) FROM fact)
),
dated AS (SELECT *, max(extraction_date_day) OVER (PARTITION BY category_description) AS last_day FROM kept),
measured AS (
    SELECT category_description, any_value(last_day) AS updated_date,
           count(*) FILTER (extraction_date_day = last_day) AS job_openings,
           count(salary_max) FILTER (extraction_date_day = last_day) AS jobs_with_salary,
           median(salary_max) FILTER (extraction_date_day = last_day) AS median_max_salary,
           min(salary_min) FILTER (extraction_date_day = last_day) AS updated_min_salary,
           max(salary_max) FILTER (extraction_date_day = last_day) AS updated_max_salary,
           avg(salary_max) AS average_max_salary,
           count(*) FILTER (ad_creation_date = extraction_date_day) AS new_job_ads
    FROM dated GROUP BY category_description
)
SELECT m.*,
       (SELECT count(*) FROM pair WHERE job_key IN (
           SELECT job_key FROM kept k WHERE k.category_description IS NOT DISTINCT FROM m.category_description)) AS jobs_mentioned,
       (SELECT max(pct_rank) FROM salaried WHERE job_key IN (
           SELECT job_key FROM kept k WHERE k.category_description IS NOT DISTINCT FROM m.category_description)) AS max_salary_rank
FROM measured m
