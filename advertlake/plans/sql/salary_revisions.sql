-- Changes of an advert's salary range between consecutive sighting days
-- (rows tied on time and salary_max: the smallest salary_min, NULL first).
WITH daily AS (
    SELECT id, d, salary_min, salary_max FROM (
        SELECT id, CAST(extraction_time_utc AT TIME ZONE 'UTC' AS DATE) AS d, salary_min, salary_max,
               row_number() OVER (PARTITION BY id, CAST(extraction_time_utc AT TIME ZONE 'UTC' AS DATE)
                                  ORDER BY extraction_time_utc DESC, salary_max NULLS LAST,
                                           salary_min NULLS FIRST) AS rn
        FROM listing_snapshots) WHERE rn = 1
),
linked AS (
    SELECT id, d, salary_min, salary_max,
           lag(d) OVER w AS previous_day, lag(salary_min) OVER w AS old_min, lag(salary_max) OVER w AS old_max
    FROM daily WINDOW w AS (PARTITION BY id ORDER BY d)
)
SELECT id, d AS day, previous_day, old_min AS old_salary_min, old_max AS old_salary_max,
       salary_min AS new_salary_min, salary_max AS new_salary_max
FROM linked
WHERE previous_day IS NOT NULL
  AND (old_min IS DISTINCT FROM salary_min OR old_max IS DISTINCT FROM salary_max)
