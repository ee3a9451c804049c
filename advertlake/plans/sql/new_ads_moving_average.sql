-- 7- and 30-day moving averages of daily new adverts over present days.
WITH {star},
daily AS (
    SELECT extraction_date_day, CAST(sum(CASE WHEN ad_creation_date = extraction_date_day THEN 1 ELSE 0 END) AS BIGINT) AS new_job_ads
    FROM fact GROUP BY extraction_date_day
)
SELECT extraction_date_day, new_job_ads,
       avg(new_job_ads) OVER (ORDER BY extraction_date_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS avg_7,
       avg(new_job_ads) OVER (ORDER BY extraction_date_day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS avg_30
FROM daily
