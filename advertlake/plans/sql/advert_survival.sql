-- Share of adverts still live after so many days (Kaplan-Meier), per category.
WITH {star},
spans AS (
    SELECT id, min(CAST(extraction_time_utc AS DATE)) AS first_day, max(CAST(extraction_time_utc AS DATE)) AS last_day
    FROM silver_listing GROUP BY id
),
newest AS (
    SELECT id, category FROM silver_listing
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extraction_time_utc DESC, category NULLS LAST) = 1
),
life AS (
    SELECT category, CAST(last_day - first_day + 1 AS INTEGER) AS lifetime_days, last_day < (SELECT max(last_day) FROM spans) AS closed
    FROM spans JOIN newest USING (id)
),
steps AS (
    SELECT category, lifetime_days, count(*) FILTER (closed) AS closed,
           (SELECT count(*) FROM life o WHERE o.category IS NOT DISTINCT FROM l.category AND o.lifetime_days >= l.lifetime_days) AS at_risk
    FROM life l GROUP BY category, lifetime_days HAVING count(*) FILTER (closed) > 0
)
SELECT category, lifetime_days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY category ORDER BY lifetime_days) AS share_live
FROM steps
