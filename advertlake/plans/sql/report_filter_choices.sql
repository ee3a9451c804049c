-- Members left on offer for technology jobs that ask for python.
WITH {star},
pair AS (
    SELECT DISTINCT b.job_key, b.skill_key FROM bridge b JOIN dim_job_description j ON j.job_description_key = b.job_key
    WHERE b.skill_key = md5('python') AND b.job_key IN (SELECT job_key FROM fact)
),
kept AS (
    SELECT * FROM fact WHERE category_key IN (SELECT category_key FROM dim_category WHERE category_description = 'Technology ')
      AND job_key IN (SELECT job_key FROM pair)
)
SELECT DISTINCT 'title' AS element, job_description_key AS member FROM kept
WHERE job_description_key IN (SELECT job_description_key FROM dim_job_description)
UNION SELECT 'location', location_key FROM kept
UNION SELECT 'contract', contract_type_key FROM kept
UNION SELECT 'job_skill', job_key || '|' || skill_key FROM pair WHERE job_key IN (SELECT job_key FROM kept)
UNION SELECT 'salary_rank', job_key FROM fact WHERE salary_max > 0 AND job_key IN (SELECT job_key FROM kept)
      AND extraction_date_day = (SELECT max(extraction_date_day) FROM fact)
