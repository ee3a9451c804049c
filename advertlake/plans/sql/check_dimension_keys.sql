-- Dimension keys held twice, and NULL dimension keys.
WITH {star},
keys AS (
    SELECT 'dim_category' AS dimension, category_key AS k FROM dim_category
    UNION ALL SELECT 'dim_company', company_key FROM dim_company
    UNION ALL SELECT 'dim_contract_type', contract_type_key FROM dim_contract_type
    UNION ALL SELECT 'dim_location', location_key FROM dim_location
    UNION ALL SELECT 'dim_skill', skill_key FROM dim_skill
    UNION ALL SELECT 'dim_job_description', job_description_key FROM dim_job_description
)
SELECT dimension, 'unique' AS kind, k AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM keys WHERE k IS NOT NULL GROUP BY dimension, k HAVING count(*) > 1
UNION ALL
SELECT dimension, 'not_null', NULL, CAST(count(*) AS BIGINT) FROM keys WHERE k IS NULL GROUP BY dimension
