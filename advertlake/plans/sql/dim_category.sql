-- The category dimension rebuilt in full from the cleaned layer.
WITH {star}
SELECT * FROM dim_category
