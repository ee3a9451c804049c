-- Fact rows without a bridge row; bridge rows without a skill.
WITH {star}
SELECT "check", violations FROM (
    SELECT 'fact_without_skill' AS "check", CAST(count(*) AS BIGINT) AS violations FROM fact
    WHERE job_key NOT IN (SELECT job_key FROM bridge)
    UNION ALL
    SELECT 'bridge_without_skill', CAST(count(*) AS BIGINT) FROM bridge
    WHERE skill_key NOT IN (SELECT skill_key FROM dim_skill WHERE skill_key IS NOT NULL)
) WHERE violations > 0
