-- Raw listing rows parsed into typed, flattened, defaulted rows.
WITH {star}
SELECT * FROM silver_listing
