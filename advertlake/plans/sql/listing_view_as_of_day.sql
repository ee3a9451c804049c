-- Snapshot rows with the title of their day and the description valid then.
WITH {star},
day_title AS (
    SELECT id, CAST(extraction_time_utc AS DATE) AS day, title FROM silver_listing
    QUALIFY row_number() OVER (PARTITION BY id, CAST(extraction_time_utc AS DATE) ORDER BY extraction_time_utc DESC, title NULLS LAST) = 1
),
scrape AS (
    SELECT id, CAST(extraction_time_utc AT TIME ZONE 'UTC' AS TIMESTAMP) AS described_at, max(length(full_description)) AS description_chars
    FROM description_scrapes GROUP BY ALL
),
valid AS (
    SELECT t.id, t.day, t.title, s.described_at, s.description_chars
    FROM day_title t LEFT JOIN scrape s ON s.id = t.id AND CAST(s.described_at AS DATE) <= t.day
    QUALIFY row_number() OVER (PARTITION BY t.id, t.day ORDER BY s.described_at DESC NULLS LAST) = 1
)
SELECT f.job_key, f.id, f.extraction_date_day, v.title, v.described_at, CAST(v.description_chars AS INTEGER) AS description_chars, f.salary_min, f.salary_max
FROM fact f LEFT JOIN valid v ON v.id = f.id AND v.day = f.extraction_date_day
