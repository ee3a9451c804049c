-- Dated versions of what each advert showed.
WITH {star},
daily AS (
    SELECT * FROM (SELECT *, CAST(extraction_time_utc AS DATE) AS day, row_number() OVER (
        PARTITION BY id, CAST(extraction_time_utc AS DATE) ORDER BY extraction_time_utc DESC, title NULLS LAST, company NULLS LAST, category NULLS LAST, country NULLS LAST, state NULLS LAST, region NULLS LAST, city NULLS LAST, contract_type NULLS LAST, contract_time NULLS LAST, salary_min NULLS LAST, salary_max NULLS LAST) AS rn
        FROM silver_listing) WHERE rn = 1
),
marked AS (
    SELECT *, row_number() OVER w = 1 OR NOT (title IS NOT DISTINCT FROM lag(title) OVER w AND company IS NOT DISTINCT FROM lag(company) OVER w AND category IS NOT DISTINCT FROM lag(category) OVER w AND country IS NOT DISTINCT FROM lag(country) OVER w AND state IS NOT DISTINCT FROM lag(state) OVER w AND region IS NOT DISTINCT FROM lag(region) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w AND contract_type IS NOT DISTINCT FROM lag(contract_type) OVER w AND contract_time IS NOT DISTINCT FROM lag(contract_time) OVER w AND salary_min IS NOT DISTINCT FROM lag(salary_min) OVER w AND salary_max IS NOT DISTINCT FROM lag(salary_max) OVER w) AS changed
    FROM daily WINDOW w AS (PARTITION BY id ORDER BY day)
)
SELECT id, CAST(row_number() OVER v AS INTEGER) AS version_no, day AS valid_from,
       CAST(lead(day) OVER v - INTERVAL 1 DAY AS DATE) AS valid_to, title, company, category, country, state, region, city, contract_type, contract_time, salary_min, salary_max
FROM marked WHERE changed WINDOW v AS (PARTITION BY id ORDER BY day)
