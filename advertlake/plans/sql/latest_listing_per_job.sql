-- Each advert's latest raw row and its number of sightings. Rows tied on time,
-- salary_max and title are told apart by the other columns, NULL first.
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS sightings,
           row_number() OVER (PARTITION BY id ORDER BY extraction_time_utc DESC NULLS LAST,
                              salary_max NULLS LAST, title NULLS LAST, company NULLS FIRST,
                              category NULLS FIRST, location NULLS FIRST, created NULLS FIRST,
                              salary_min NULLS FIRST, contract_type NULLS FIRST, contract_time NULLS FIRST) AS rn
    FROM listing_snapshots
)
SELECT id, title, company, category, location, created, salary_min, salary_max, contract_type, contract_time,
       extraction_time_utc, CAST(sightings AS BIGINT) AS sightings
FROM ranked WHERE rn = 1
