-- Days between each advert's stated creation and its first sighting.
WITH {star},
first_day AS (SELECT id, min(CAST(extraction_time_utc AS DATE)) AS first_seen_day FROM silver_listing GROUP BY id)
SELECT f.id, min(CAST(s.ad_creation_time_utc AS DATE)) AS created_day, f.first_seen_day,
       CAST(date_diff('day', min(CAST(s.ad_creation_time_utc AS DATE)), f.first_seen_day) AS INTEGER) AS delay_days
FROM first_day f JOIN silver_listing s ON s.id = f.id AND CAST(s.extraction_time_utc AS DATE) = f.first_seen_day
GROUP BY f.id, f.first_seen_day
HAVING min(s.ad_creation_time_utc) IS NOT NULL
