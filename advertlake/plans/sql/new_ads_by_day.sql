-- Per snapshot day: rows, and rows of adverts created that day.
WITH {star}
SELECT extraction_date_day, CAST(count(*) AS BIGINT) AS snapshot_rows,
       CAST(sum(CASE WHEN ad_creation_date = extraction_date_day THEN 1 ELSE 0 END) AS BIGINT) AS new_job_ads
FROM fact GROUP BY extraction_date_day
