-- Salaried current openings against the median of their category and state.
WITH {star},
opening AS (
    SELECT id, category, state, salary_max FROM silver_listing
    WHERE salary_max > 0 AND CAST(extraction_time_utc AS DATE) = (SELECT max(CAST(extraction_time_utc AS DATE)) FROM silver_listing)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY salary_max DESC, category NULLS LAST, state NULLS LAST) = 1
),
compared AS (
    SELECT *, count(*) OVER peers AS peers, median(salary_max) OVER peers AS peer_median FROM opening
    WINDOW peers AS (PARTITION BY category, state)
)
SELECT *, salary_max / peer_median AS relative_pay, percent_rank() OVER (ORDER BY salary_max / peer_median) AS pct_rank FROM compared
