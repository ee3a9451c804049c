-- Whole-year calendar spanning the fact's extraction days.
WITH {star},
span AS (SELECT min(extraction_date_day) AS lo, max(extraction_date_day) AS hi FROM fact),
days AS (
    SELECT CAST(unnest(generate_series(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31), INTERVAL 1 DAY)) AS DATE) AS date_day
    FROM span
)
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year_number, CAST(month(date_day) AS INTEGER) AS month_no,
       monthname(date_day) AS month, CAST(quarter(date_day) AS INTEGER) AS quarter_no,
       'Qtr ' || quarter(date_day) AS quarter, CAST(day(date_day) AS INTEGER) AS day_of_month
FROM days
