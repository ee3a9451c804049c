-- Distinct hashed (job, skill) pairs.
WITH {star}
SELECT job_key, skill_key FROM bridge
