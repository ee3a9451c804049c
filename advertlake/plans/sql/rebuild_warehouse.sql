-- Rows and distinct keys of every cleaned and star table after a full refresh.
WITH {star},
days AS (SELECT unnest(range(DATE '2020-01-01', DATE '2035-01-01', INTERVAL 1 DAY)) AS day)
SELECT 'silver_listings' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM silver_listing
UNION ALL
SELECT 'silver_descriptions' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM silver_description
UNION ALL
SELECT 'silver_skills' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM silver_skill
UNION ALL
SELECT 'dim_category' AS table_name, count(*) AS row_count, count(DISTINCT category_key) AS distinct_keys FROM dim_category
UNION ALL
SELECT 'dim_company' AS table_name, count(*) AS row_count, count(DISTINCT company_key) AS distinct_keys FROM dim_company
UNION ALL
SELECT 'dim_contract_type' AS table_name, count(*) AS row_count, count(DISTINCT contract_type_key) AS distinct_keys FROM dim_contract_type
UNION ALL
SELECT 'dim_location' AS table_name, count(*) AS row_count, count(DISTINCT location_key) AS distinct_keys FROM dim_location
UNION ALL
SELECT 'dim_skill' AS table_name, count(*) AS row_count, count(DISTINCT skill_key) AS distinct_keys FROM dim_skill
UNION ALL
SELECT 'dim_job_description' AS table_name, count(*) AS row_count, count(DISTINCT job_description_key) AS distinct_keys FROM dim_job_description
UNION ALL
SELECT 'bridge_job_skill' AS table_name, count(*) AS row_count, count(DISTINCT job_key) AS distinct_keys FROM bridge
UNION ALL
SELECT 'fact_daily_snapshot' AS table_name, count(*) AS row_count, count(DISTINCT job_key) AS distinct_keys FROM fact
UNION ALL
SELECT 'dim_date' AS table_name, count(*) AS row_count, count(DISTINCT day) AS distinct_keys FROM days
UNION ALL
SELECT 'dim_ad_creation_date' AS table_name, count(*) AS row_count, count(DISTINCT day) AS distinct_keys FROM days
UNION ALL
SELECT 'dim_extraction_date' AS table_name, count(*) AS row_count, count(DISTINCT day) AS distinct_keys FROM days
