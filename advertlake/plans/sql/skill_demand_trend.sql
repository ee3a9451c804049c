-- Weekly distinct live jobs per non-empty skill.
WITH {star},
weeks AS (SELECT DISTINCT CAST(date_trunc('week', extraction_date_day) AS DATE) AS week_start, job_key FROM fact)
SELECT w.week_start, k.skill, CAST(count(DISTINCT w.job_key) AS BIGINT) AS live_jobs
FROM weeks w JOIN bridge b ON b.job_key = w.job_key JOIN dim_skill k ON k.skill_key = b.skill_key
WHERE k.skill <> ''
GROUP BY w.week_start, k.skill
