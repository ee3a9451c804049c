-- Ordered pairs of adverts with equal company, normalised title and place,
-- the later first seen 1 to 30 days after the earlier was last seen.
WITH {star},
latest AS (
    SELECT * FROM (
        SELECT id, title, company, country, state, region, city,
               row_number() OVER (PARTITION BY id ORDER BY extraction_time_utc DESC, title NULLS LAST) AS rn
        FROM silver_listing) WHERE rn = 1
),
spans AS (
    SELECT id, min(CAST(extraction_time_utc AS DATE)) AS first_day, max(CAST(extraction_time_utc AS DATE)) AS last_day
    FROM silver_listing GROUP BY id
),
base AS (
    SELECT l.id, s.first_day, s.last_day, l.company,
           regexp_replace(trim(lower(l.title)), '\s+', ' ', 'g') AS norm_title, l.country, l.state, l.region, l.city
    FROM latest l JOIN spans s ON s.id = l.id
    WHERE l.company IS NOT NULL AND l.company <> ''
)
SELECT a.id AS earlier_id, b.id AS later_id, a.company,
       CAST(date_diff('day', a.last_day, b.first_day) AS INTEGER) AS gap_days
FROM base a JOIN base b
  ON a.company = b.company AND a.norm_title = b.norm_title AND a.country = b.country AND a.state = b.state
 AND a.region = b.region AND a.city = b.city AND a.id <> b.id
WHERE date_diff('day', a.last_day, b.first_day) BETWEEN 1 AND 30
