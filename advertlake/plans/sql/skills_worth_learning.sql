-- The one skill that openings ask for beyond those held.
WITH {star},
opening AS (
    SELECT job_key, max(nullif(salary_max, 0)) AS salary_max FROM fact
    WHERE extraction_date_day = (SELECT max(extraction_date_day) FROM fact) GROUP BY job_key
),
short_of AS (
    SELECT b.job_key, min(k.skill) AS skill FROM bridge b JOIN dim_skill k USING (skill_key)
    WHERE k.skill <> '' AND k.skill NOT IN ('python', 'sql', 'spark', 'aws', 'docker', 'git', 'airflow', 'etl')
    GROUP BY b.job_key HAVING count(*) = 1
)
SELECT skill, count(*) AS openings, CAST(median(salary_max) AS DOUBLE) AS median_salary_max
FROM opening JOIN short_of USING (job_key) GROUP BY skill
