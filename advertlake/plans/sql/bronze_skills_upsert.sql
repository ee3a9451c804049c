-- One current raw skill reply per advert.
WITH {star}
SELECT id, skill, extraction_time_utc FROM reply_current
