-- Per load day: live, newly appeared and disappeared adverts.
WITH seen AS (
    SELECT DISTINCT id, CAST(extraction_time_utc AT TIME ZONE 'UTC' AS DATE) AS d FROM listing_snapshots
),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT d FROM seen))
SELECT x.d AS day,
       CAST((SELECT count(*) FROM seen s WHERE s.d = x.d) AS BIGINT) AS live,
       CAST((SELECT count(*) FROM seen s WHERE s.d = x.d
             AND NOT EXISTS (SELECT 1 FROM seen q WHERE q.id = s.id AND q.d = x.p)) AS BIGINT) AS appeared,
       CAST((SELECT count(*) FROM seen s WHERE s.d = x.p
             AND NOT EXISTS (SELECT 1 FROM seen q WHERE q.id = s.id AND q.d = x.d)) AS BIGINT) AS disappeared
FROM days x
