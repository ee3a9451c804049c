-- Skills by distinct jobs in the fact asking for them, dense-ranked.
WITH {star},
counts AS (
    SELECT k.skill, count(DISTINCT b.job_key) AS jobs
    FROM bridge b JOIN dim_skill k ON k.skill_key = b.skill_key
    WHERE b.job_key IN (SELECT job_key FROM fact)
    GROUP BY k.skill
)
SELECT skill, CAST(jobs AS BIGINT) AS jobs, CAST(dense_rank() OVER (ORDER BY jobs DESC) AS INTEGER) AS rank FROM counts
