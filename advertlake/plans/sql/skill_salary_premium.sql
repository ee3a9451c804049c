-- Mean salary_max of current salaried jobs with and without each skill.
WITH {star},
newest AS (
    SELECT job_key, salary_max FROM (
        SELECT job_key, salary_max, row_number() OVER (PARTITION BY job_key
               ORDER BY extraction_date_day DESC, salary_max DESC NULLS LAST) AS rn FROM fact) WHERE rn = 1
),
jobs AS (SELECT * FROM newest WHERE salary_max > 0),
per AS (
    SELECT k.skill, count(*) AS jobs_with, sum(j.salary_max) AS sum_with
    FROM jobs j JOIN bridge b ON b.job_key = j.job_key JOIN dim_skill k ON k.skill_key = b.skill_key
    WHERE k.skill <> '' GROUP BY k.skill
),
m AS (
    SELECT skill, jobs_with, sum_with / jobs_with AS mean_salary_with,
           CASE WHEN (SELECT count(*) FROM jobs) - jobs_with = 0 THEN NULL
                ELSE ((SELECT sum(salary_max) FROM jobs) - sum_with) / ((SELECT count(*) FROM jobs) - jobs_with) END
               AS mean_salary_without
    FROM per
)
SELECT skill, CAST(jobs_with AS BIGINT) AS jobs_with, mean_salary_with, mean_salary_without,
       CASE WHEN mean_salary_without = 0 THEN NULL ELSE mean_salary_with / mean_salary_without - 1 END AS premium
FROM m
