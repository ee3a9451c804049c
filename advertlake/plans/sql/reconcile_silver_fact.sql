-- Per (id, day) row counts of silver (calendar days) and fact on one side only.
WITH {star},
s AS (
    SELECT id, CAST(extraction_time_utc AS DATE) AS day, count(*) AS row_count FROM silver_listing
    WHERE CAST(extraction_time_utc AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2034-12-31' GROUP BY 1, 2
),
f AS (SELECT id, extraction_date_day AS day, count(*) AS row_count FROM fact GROUP BY 1, 2)
SELECT 'silver' AS only_in, * FROM (SELECT * FROM s EXCEPT SELECT * FROM f)
UNION ALL
SELECT 'fact', * FROM (SELECT * FROM f EXCEPT SELECT * FROM s)
