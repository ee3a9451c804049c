-- Skills of the better-paid data-engineer jobs: newest salaried row per job,
-- title and company required, exact percent rank of salary_max above 0.5.
WITH {star},
salaried AS (
    SELECT job_key, company_key, salary_max FROM (
        SELECT *, row_number() OVER (PARTITION BY job_key ORDER BY extraction_date_day DESC, salary_max DESC) AS rn
        FROM fact WHERE salary_max > 0) WHERE rn = 1
),
jobs AS (
    SELECT s.job_key, s.salary_max
    FROM salaried s
    JOIN dim_job_description d ON d.job_description_key = s.job_key
    JOIN dim_company c ON c.company_key = s.company_key
    WHERE lower(d.title) LIKE '%data%engineer'
),
ranked AS (
    SELECT job_key, percent_rank() OVER (ORDER BY salary_max) AS pct_rank FROM jobs
)
SELECT k.skill, CAST(count(*) AS BIGINT) AS job_required_count
FROM ranked r JOIN bridge b ON b.job_key = r.job_key JOIN dim_skill k ON k.skill_key = b.skill_key
WHERE r.pct_rank > 0.5
GROUP BY k.skill
