-- Median and mean salary_max of each job's latest row, per skill.
WITH {star},
newest AS (
    SELECT job_key, salary_max FROM (
        SELECT job_key, salary_max, row_number() OVER (PARTITION BY job_key
               ORDER BY extraction_date_day DESC, salary_max DESC NULLS LAST) AS rn FROM fact) WHERE rn = 1
)
SELECT k.skill, CAST(count(*) AS BIGINT) AS jobs, median(CAST(n.salary_max AS DOUBLE)) AS median_salary_max,
       avg(n.salary_max) AS mean_salary_max
FROM newest n JOIN bridge b ON b.job_key = n.job_key JOIN dim_skill k ON k.skill_key = b.skill_key
WHERE n.salary_max > 0
GROUP BY k.skill
