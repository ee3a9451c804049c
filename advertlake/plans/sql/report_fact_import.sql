-- Fact rows for reports, with the new-advert flag (no cutoff).
WITH {star}
SELECT job_key, id, category_key, company_key, location_key, contract_type_key, ad_creation_date,
       extraction_date_day, salary_min, salary_max,
       CASE WHEN ad_creation_date = extraction_date_day THEN 1 ELSE 0 END AS is_new_job
FROM fact
