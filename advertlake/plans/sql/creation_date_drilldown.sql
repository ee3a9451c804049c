-- Salary and new-advert sums at each level of the creation date.
WITH {star},
r AS (
    SELECT CAST(year(ad_creation_date) AS INTEGER) AS ad_creation_year_number,
           CAST(quarter(ad_creation_date) AS INTEGER) AS ad_creation_quarter_of_year,
           CAST(month(ad_creation_date) AS INTEGER) AS ad_creation_month_of_year, ad_creation_date AS ad_creation_date_day,
           salary_min, salary_max, CASE WHEN ad_creation_date = extraction_date_day THEN 1 ELSE 0 END AS is_new_job
    FROM fact
)
SELECT CASE grouping(ad_creation_year_number, ad_creation_quarter_of_year, ad_creation_month_of_year, ad_creation_date_day)
            WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'all' END AS level,
       ad_creation_year_number, ad_creation_quarter_of_year, ad_creation_month_of_year, ad_creation_date_day,
       CAST(sum(salary_min) AS BIGINT) AS sum_salary_min, CAST(sum(salary_max) AS BIGINT) AS sum_salary_max,
       CAST(sum(is_new_job) AS BIGINT) AS new_job_ads
FROM r GROUP BY ROLLUP (ad_creation_year_number, ad_creation_quarter_of_year, ad_creation_month_of_year, ad_creation_date_day)
