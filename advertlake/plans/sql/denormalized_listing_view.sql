-- Every fact row with its dimension attributes attached.
WITH {star}
SELECT f.job_key, f.id, f.extraction_date_day, f.ad_creation_date, c.category_description, m.company,
       l.country, l.state, l.region, l.city, t.contract_type, t.contract_time, j.title,
       CAST(year(f.extraction_date_day) AS INTEGER) AS year_number,
       CAST(month(f.extraction_date_day) AS INTEGER) AS month_of_year, f.salary_min, f.salary_max
FROM fact f
LEFT JOIN dim_category c ON c.category_key = f.category_key
LEFT JOIN dim_company m ON m.company_key = f.company_key
LEFT JOIN dim_location l ON l.location_key = f.location_key
LEFT JOIN dim_contract_type t ON t.contract_type_key = f.contract_type_key
LEFT JOIN dim_job_description j ON j.job_description_key = f.job_description_key
