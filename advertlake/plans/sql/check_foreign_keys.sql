-- Fact rows whose dimension key is NULL or finds no dimension row.
WITH {star}
SELECT 'category' AS "check", id, extraction_date_day FROM fact
WHERE category_key IS NULL OR category_key NOT IN (SELECT category_key FROM dim_category WHERE category_key IS NOT NULL)
UNION ALL
SELECT 'company', id, extraction_date_day FROM fact
WHERE company_key IS NULL OR company_key NOT IN (SELECT company_key FROM dim_company WHERE company_key IS NOT NULL)
UNION ALL
SELECT 'contract_type', id, extraction_date_day FROM fact
WHERE contract_type_key IS NULL OR contract_type_key NOT IN (SELECT contract_type_key FROM dim_contract_type)
UNION ALL
SELECT 'description', id, extraction_date_day FROM fact
WHERE job_description_key IS NULL
   OR job_description_key NOT IN (SELECT job_description_key FROM dim_job_description)
UNION ALL
SELECT 'location', id, extraction_date_day FROM fact
WHERE location_key IS NULL OR location_key NOT IN (SELECT location_key FROM dim_location)
