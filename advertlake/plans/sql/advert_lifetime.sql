-- Lifetime of closed adverts per category of their latest row.
WITH {star},
latest_category AS (
    SELECT id, category FROM (
        SELECT id, category, row_number() OVER (PARTITION BY id ORDER BY extraction_time_utc DESC,
                                                category NULLS LAST) AS rn
        FROM silver_listing) WHERE rn = 1
),
spans AS (
    SELECT s.id, min(CAST(s.extraction_time_utc AS DATE)) AS first_day,
           max(CAST(s.extraction_time_utc AS DATE)) AS last_day, any_value(c.category) AS category
    FROM silver_listing s JOIN latest_category c ON c.id = s.id GROUP BY s.id
),
closed AS (
    SELECT *, CAST(date_diff('day', first_day, last_day) + 1 AS INTEGER) AS lifetime_days FROM spans
    WHERE last_day <> (SELECT max(CAST(extraction_time_utc AS DATE)) FROM silver_listing)
)
SELECT category, CAST(count(*) AS BIGINT) AS closed_jobs, avg(lifetime_days) AS mean_days,
       median(CAST(lifetime_days AS DOUBLE)) AS median_days, max(lifetime_days) AS max_days
FROM closed GROUP BY category
