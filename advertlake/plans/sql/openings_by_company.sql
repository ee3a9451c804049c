-- Per company: its own latest fact day and its rows on that day.
WITH {star},
rows_ AS (
    SELECT m.company, f.extraction_date_day AS d FROM fact f LEFT JOIN dim_company m ON m.company_key = f.company_key
),
marked AS (SELECT *, max(d) OVER (PARTITION BY company) AS l FROM rows_)
SELECT company, max(l) AS updated_date, CAST(count(*) AS BIGINT) AS job_openings
FROM marked WHERE d = l GROUP BY company
