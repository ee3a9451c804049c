-- Per (id, extraction time) row counts present on one side only.
WITH {star},
b AS (SELECT id, ext_ts AS extraction_time_utc, count(*) AS row_count FROM listing_raw GROUP BY 1, 2),
s AS (SELECT id, extraction_time_utc, count(*) AS row_count FROM silver_listing GROUP BY 1, 2)
SELECT 'bronze' AS only_in, * FROM (SELECT * FROM b EXCEPT SELECT * FROM s)
UNION ALL
SELECT 'silver', * FROM (SELECT * FROM s EXCEPT SELECT * FROM b)
