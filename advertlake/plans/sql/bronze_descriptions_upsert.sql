-- One current raw description per advert.
WITH {star}
SELECT id, full_description, extraction_time_utc FROM description_current
