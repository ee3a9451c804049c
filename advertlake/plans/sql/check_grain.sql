-- Grain values held by more than one row: bridge, raw listings per day, fact.
WITH {star}
SELECT 'bridge' AS "check", job_key || '|' || skill_key AS grain, CAST(count(*) AS BIGINT) AS rows
FROM bridge GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'bronze_listing', id || '|' || strftime(CAST(ext_ts AS DATE), '%Y-%m-%d'), CAST(count(*) AS BIGINT)
FROM listing_raw GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'fact', job_key || '|' || strftime(extraction_date_day, '%Y-%m-%d'), CAST(count(*) AS BIGINT)
FROM fact GROUP BY 2 HAVING count(*) > 1
