-- Latest 7- and 30-day mean of daily new adverts per category, and momentum.
WITH {star},
daily AS (
    SELECT c.category_description, f.extraction_date_day AS d,
           sum(CASE WHEN f.ad_creation_date = f.extraction_date_day THEN 1 ELSE 0 END) AS n
    FROM fact f LEFT JOIN dim_category c ON c.category_key = f.category_key
    GROUP BY c.category_description, f.extraction_date_day
),
marked AS (
    SELECT *, max(d) OVER (PARTITION BY category_description) AS l FROM daily
),
agg AS (
    SELECT category_description, max(l) AS updated_date,
           avg(CASE WHEN date_diff('day', d, l) < 7 THEN n END) AS latest_avg_7,
           avg(CASE WHEN date_diff('day', d, l) < 30 THEN n END) AS latest_avg_30
    FROM marked GROUP BY category_description
)
SELECT category_description, updated_date, latest_avg_7, latest_avg_30,
       CASE WHEN latest_avg_30 = 0 THEN NULL ELSE latest_avg_7 / latest_avg_30 - 1 END AS momentum
FROM agg
