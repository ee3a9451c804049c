-- All 25 data checks as (check, violations, passed).
WITH {star},
dim_keys AS (
    SELECT 'category' AS d, category_key AS k FROM dim_category
    UNION ALL SELECT 'company', company_key FROM dim_company
    UNION ALL SELECT 'contract_type', contract_type_key FROM dim_contract_type
    UNION ALL SELECT 'location', location_key FROM dim_location
    UNION ALL SELECT 'skill', skill_key FROM dim_skill
    UNION ALL SELECT 'job_description', job_description_key FROM dim_job_description
),
names AS (SELECT unnest(['category', 'company', 'contract_type', 'location', 'skill', 'job_description']) AS d),
uniq AS (
    SELECT n.d, (SELECT count(*) FROM (SELECT k FROM dim_keys x WHERE x.d = n.d AND k IS NOT NULL
                                       GROUP BY k HAVING count(*) > 1)) AS v
    FROM names n
),
nulls AS (
    SELECT n.d, CASE WHEN (SELECT count(*) FROM dim_keys x WHERE x.d = n.d AND k IS NULL) > 0 THEN 1 ELSE 0 END AS v
    FROM names n
),
counts AS (
    SELECT 'unique_' || d AS "check", v FROM uniq
    UNION ALL SELECT 'not_null_' || d, v FROM nulls
    UNION ALL SELECT 'grain_bridge', (SELECT count(*) FROM (SELECT 1 FROM bridge GROUP BY job_key, skill_key HAVING count(*) > 1))
    UNION ALL SELECT 'grain_bronze_listing', (SELECT count(*) FROM (SELECT 1 FROM listing_raw GROUP BY id, CAST(ext_ts AS DATE) HAVING count(*) > 1))
    UNION ALL SELECT 'grain_fact', (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY job_key, extraction_date_day HAVING count(*) > 1))
    UNION ALL SELECT 'fk_category', (SELECT count(*) FROM fact WHERE category_key IS NULL OR category_key NOT IN (SELECT category_key FROM dim_category WHERE category_key IS NOT NULL))
    UNION ALL SELECT 'fk_company', (SELECT count(*) FROM fact WHERE company_key IS NULL OR company_key NOT IN (SELECT company_key FROM dim_company WHERE company_key IS NOT NULL))
    UNION ALL SELECT 'fk_contract_type', (SELECT count(*) FROM fact WHERE contract_type_key IS NULL OR contract_type_key NOT IN (SELECT contract_type_key FROM dim_contract_type WHERE contract_type_key IS NOT NULL))
    UNION ALL SELECT 'fk_description', (SELECT count(*) FROM fact WHERE job_description_key IS NULL OR job_description_key NOT IN (SELECT job_description_key FROM dim_job_description WHERE job_description_key IS NOT NULL))
    UNION ALL SELECT 'fk_location', (SELECT count(*) FROM fact WHERE location_key IS NULL OR location_key NOT IN (SELECT location_key FROM dim_location WHERE location_key IS NOT NULL))
    UNION ALL SELECT 'coverage_description', (SELECT count(*) FROM listing_snapshots WHERE id NOT IN (SELECT id FROM description_scrapes WHERE id IS NOT NULL))
    UNION ALL SELECT 'coverage_skill', (SELECT count(*) FROM listing_snapshots WHERE id NOT IN (SELECT id FROM skill_replies WHERE id IS NOT NULL))
    UNION ALL SELECT 'bridge', (SELECT count(*) FROM fact WHERE job_key NOT IN (SELECT job_key FROM bridge))
                             + (SELECT count(*) FROM bridge WHERE skill_key NOT IN (SELECT skill_key FROM dim_skill WHERE skill_key IS NOT NULL))
    UNION ALL SELECT 'reconcile_bronze_silver', (
        SELECT count(*) FROM (
            (SELECT id, ext_ts, count(*) FROM listing_raw GROUP BY 1, 2
             EXCEPT SELECT id, extraction_time_utc, count(*) FROM silver_listing GROUP BY 1, 2)
            UNION ALL
            (SELECT id, extraction_time_utc, count(*) FROM silver_listing GROUP BY 1, 2
             EXCEPT SELECT id, ext_ts, count(*) FROM listing_raw GROUP BY 1, 2)))
    UNION ALL SELECT 'reconcile_silver_fact', (
        SELECT count(*) FROM (
            (SELECT id, CAST(extraction_time_utc AS DATE), count(*) FROM silver_listing
             WHERE CAST(extraction_time_utc AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2034-12-31' GROUP BY 1, 2
             EXCEPT SELECT id, extraction_date_day, count(*) FROM fact GROUP BY 1, 2)
            UNION ALL
            (SELECT id, extraction_date_day, count(*) FROM fact GROUP BY 1, 2
             EXCEPT SELECT id, CAST(extraction_time_utc AS DATE), count(*) FROM silver_listing
             WHERE CAST(extraction_time_utc AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2034-12-31' GROUP BY 1, 2)))
)
SELECT "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM counts
