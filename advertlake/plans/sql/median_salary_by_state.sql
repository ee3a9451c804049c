-- Exact median salaries per state on its own latest day.
WITH {star},
rows_ AS (
    SELECT l.state, f.extraction_date_day AS d, f.salary_min, f.salary_max
    FROM fact f LEFT JOIN dim_location l ON l.location_key = f.location_key
),
marked AS (SELECT *, max(d) OVER (PARTITION BY state) AS l FROM rows_)
SELECT state, max(l) AS updated_date, median(CAST(salary_min AS DOUBLE)) AS median_min_salary,
       median(CAST(salary_max AS DOUBLE)) AS median_max_salary
FROM marked WHERE d = l GROUP BY state
