-- Pairs of non-empty skills sharing an advert, with their lift.
WITH {star},
pairs AS (SELECT DISTINCT id, skill FROM silver_skill WHERE skill <> ''),
per_skill AS (SELECT skill, count(*) AS n FROM pairs GROUP BY skill),
both_ AS (
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS jobs
    FROM pairs a JOIN pairs b ON a.id = b.id AND a.skill < b.skill
    GROUP BY a.skill, b.skill
)
SELECT x.skill_a, x.skill_b, CAST(x.jobs AS BIGINT) AS jobs,
       x.jobs * (SELECT count(DISTINCT id) FROM pairs) / (pa.n * pb.n) AS lift
FROM both_ x JOIN per_skill pa ON pa.skill = x.skill_a JOIN per_skill pb ON pb.skill = x.skill_b
