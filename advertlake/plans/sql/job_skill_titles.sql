-- Distinct job, title and skill of jobs present in the fact.
WITH {star}
SELECT DISTINCT b.job_key, j.title, b.skill_key, k.skill, 1 AS mention
FROM bridge b
JOIN dim_job_description j ON j.job_description_key = b.job_key
JOIN dim_skill k ON k.skill_key = b.skill_key
WHERE b.job_key IN (SELECT job_key FROM fact)
