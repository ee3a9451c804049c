-- Current full text per advert.
WITH {star}
SELECT id, job_description FROM silver_description
