-- Salary and new-advert sums at year, quarter, month and day levels.
WITH {star},
r AS (
    SELECT CAST(year(extraction_date_day) AS INTEGER) AS year_number,
           CAST(quarter(extraction_date_day) AS INTEGER) AS quarter_of_year,
           CAST(month(extraction_date_day) AS INTEGER) AS month_of_year, extraction_date_day AS date_day,
           salary_min, salary_max, CASE WHEN ad_creation_date = extraction_date_day THEN 1 ELSE 0 END AS is_new_job
    FROM fact
)
SELECT CASE grouping(year_number, quarter_of_year, month_of_year, date_day)
            WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'all' END AS level,
       year_number, quarter_of_year, month_of_year, date_day,
       CAST(sum(salary_min) AS BIGINT) AS sum_salary_min, CAST(sum(salary_max) AS BIGINT) AS sum_salary_max,
       CAST(sum(is_new_job) AS BIGINT) AS new_job_ads
FROM r GROUP BY ROLLUP (year_number, quarter_of_year, month_of_year, date_day)
