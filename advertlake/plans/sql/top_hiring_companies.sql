-- Top ten companies per month by adverts first seen that month.
WITH {star},
first_day AS (SELECT id, min(CAST(extraction_time_utc AS DATE)) AS d FROM silver_listing GROUP BY id),
owner AS (
    SELECT f.id, f.d, min(s.company) AS company
    FROM first_day f JOIN silver_listing s ON s.id = f.id AND CAST(s.extraction_time_utc AS DATE) = f.d
    WHERE s.company IS NOT NULL AND s.company <> ''
    GROUP BY f.id, f.d
),
counts AS (
    SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, company, count(*) AS new_adverts
    FROM owner GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY new_adverts DESC, company) AS rank FROM counts
)
SELECT month_start, CAST(rank AS INTEGER) AS rank, company, CAST(new_adverts AS BIGINT) AS new_adverts
FROM ranked WHERE rank <= 10
