-- Per company: adverts, those showing a salary on their latest sighting, and
-- those whose shown salary the service predicted.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extraction_time_utc DESC NULLS LAST,
                                 salary_max NULLS LAST, title NULLS LAST, company NULLS FIRST,
                                 category NULLS FIRST, location NULLS FIRST, created NULLS FIRST,
                                 salary_min NULLS FIRST, contract_type NULLS FIRST, contract_time NULLS FIRST,
                                 salary_is_predicted NULLS FIRST) AS rn
    FROM listing_snapshots
),
cur AS (
    SELECT regexp_extract(company, '(?s)display_name=(.*),', 1) AS company,
           coalesce(salary_max > 0, false) AS shown, coalesce(salary_max > 0, false) AND salary_is_predicted = '1' AS predicted
    FROM ranked WHERE rn = 1
)
SELECT company, CAST(count(*) AS BIGINT) AS adverts, CAST(count(*) FILTER (WHERE shown) AS BIGINT) AS with_salary,
       CAST(count(*) FILTER (WHERE predicted) AS BIGINT) AS predicted_salary,
       count(*) FILTER (WHERE shown) / count(*) AS salary_shown_share,
       CASE WHEN count(*) FILTER (WHERE shown) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE predicted) / count(*) FILTER (WHERE shown) END AS predicted_share
FROM cur GROUP BY company
