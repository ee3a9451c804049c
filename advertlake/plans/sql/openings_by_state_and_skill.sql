-- Distinct jobs per state and skill on the latest fact day.
WITH {star},
today AS (
    SELECT DISTINCT f.job_key, l.state
    FROM fact f JOIN dim_location l ON l.location_key = f.location_key
    WHERE f.extraction_date_day = (SELECT max(extraction_date_day) FROM fact)
)
SELECT t.state, k.skill, CAST(count(DISTINCT t.job_key) AS BIGINT) AS openings
FROM today t JOIN bridge b ON b.job_key = t.job_key JOIN dim_skill k ON k.skill_key = b.skill_key
GROUP BY t.state, k.skill
