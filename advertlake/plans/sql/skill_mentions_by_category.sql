-- Distinct jobs per category and skill.
WITH {star},
titles AS (
    SELECT DISTINCT b.job_key, k.skill FROM bridge b
    JOIN dim_job_description j ON j.job_description_key = b.job_key
    JOIN dim_skill k ON k.skill_key = b.skill_key
    WHERE b.job_key IN (SELECT job_key FROM fact)
),
cats AS (
    SELECT DISTINCT f.job_key, c.category_description FROM fact f LEFT JOIN dim_category c ON c.category_key = f.category_key
)
SELECT c.category_description, t.skill, CAST(count(DISTINCT t.job_key) AS BIGINT) AS jobs_mentioned
FROM titles t JOIN cats c ON c.job_key = t.job_key
GROUP BY c.category_description, t.skill
