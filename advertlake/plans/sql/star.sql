-- Cleaned layer and star schema over the raw tables, as common table
-- expressions shared by the job statements (DuckDB dialect, UTC days).
listing_raw AS (
    SELECT *, CAST(extraction_time_utc AT TIME ZONE 'UTC' AS TIMESTAMP) AS ext_ts
    FROM listing_snapshots
),
silver_listing AS (
    SELECT
        id,
        title,
        regexp_extract(category, 'label=([A-Za-z0-9_ \t\n\x0B\f\r|]*)', 1) AS category,
        regexp_extract(company, '(?s)display_name=(.*),', 1) AS company,
        coalesce(string_split(regexp_extract(location, '(?s)area=\[(.*)\]', 1), ',')[1], 'N/A') AS country,
        coalesce(string_split(regexp_extract(location, '(?s)area=\[(.*)\]', 1), ',')[2], 'N/A') AS state,
        coalesce(string_split(regexp_extract(location, '(?s)area=\[(.*)\]', 1), ',')[3], 'N/A') AS region,
        coalesce(string_split(regexp_extract(location, '(?s)area=\[(.*)\]', 1), ',')[4], 'N/A') AS city,
        CASE WHEN regexp_matches(created, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$')
             THEN TRY_CAST(regexp_replace(replace(created, 'T', ' '), 'Z$', '') AS TIMESTAMP) END
            AS ad_creation_time_utc,
        salary_is_predicted,
        coalesce(contract_type, 'N/A') AS contract_type,
        coalesce(contract_time, 'N/A') AS contract_time,
        salary_min,
        salary_max,
        description,
        ext_ts AS extraction_time_utc
    FROM listing_raw
),
description_current AS (
    SELECT id, full_description, extraction_time_utc FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY extraction_time_utc DESC NULLS LAST,
                                     length(full_description) DESC NULLS LAST, full_description NULLS LAST) AS rn
        FROM description_scrapes) WHERE rn = 1
),
silver_description AS (
    SELECT id, full_description AS job_description FROM description_current
),
reply_current AS (
    SELECT id, skill, extraction_time_utc FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY extraction_time_utc DESC NULLS LAST,
                                     length(skill) DESC NULLS LAST, skill NULLS LAST) AS rn
        FROM skill_replies) WHERE rn = 1
),
reply_line AS (
    SELECT id,
           replace(coalesce(list_filter(regexp_split_to_array(skill, '[\t\n\x0B\f\r]'),
                                        lambda l: len(string_split(l, ' | ')) >= 3)[1], ''),
                   'Result: ', '') AS line
    FROM reply_current WHERE skill IS NOT NULL
),
silver_skill AS (
    SELECT id, lower(unnest(string_split(line, ' | '))) AS skill FROM reply_line
),
dim_skill AS (
    SELECT DISTINCT md5(skill) AS skill_key, skill FROM silver_skill
),
bridge AS (
    SELECT DISTINCT md5(id) AS job_key, md5(skill) AS skill_key FROM silver_skill
),
newest_title AS (
    SELECT id, title FROM (
        SELECT id, title, row_number() OVER (PARTITION BY id ORDER BY extraction_time_utc DESC NULLS LAST,
                                             title NULLS LAST) AS rn
        FROM silver_listing) WHERE rn = 1
),
dim_job_description AS (
    SELECT md5(t.id) AS job_description_key, t.title, d.job_description
    FROM newest_title t JOIN silver_description d ON t.id = d.id
),
dim_category AS (
    SELECT DISTINCT md5(category) AS category_key, category AS category_description FROM silver_listing
),
dim_company AS (
    SELECT DISTINCT md5(company) AS company_key, company FROM silver_listing
),
dim_contract_type AS (
    SELECT DISTINCT md5(contract_type || contract_time) AS contract_type_key, contract_type, contract_time
    FROM silver_listing
),
dim_location AS (
    SELECT DISTINCT md5(country || state || region || city) AS location_key, country, state, region, city
    FROM silver_listing
),
fact AS (
    SELECT
        md5(id) AS job_key,
        id,
        md5(category) AS category_key,
        md5(company) AS company_key,
        md5(country || state || region || city) AS location_key,
        md5(contract_type || contract_time) AS contract_type_key,
        md5(id) AS job_description_key,
        md5(strftime(CAST(ad_creation_time_utc AS DATE), '%Y-%m-%d')) AS ad_creation_date_key,
        CAST(ad_creation_time_utc AS DATE) AS ad_creation_date,
        md5(strftime(CAST(extraction_time_utc AS DATE), '%Y-%m-%d')) AS extraction_date_key,
        CAST(extraction_time_utc AS DATE) AS extraction_date_day,
        salary_min,
        salary_max
    FROM silver_listing
    WHERE CAST(ad_creation_time_utc AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2034-12-31'
      AND CAST(extraction_time_utc AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2034-12-31'
),
