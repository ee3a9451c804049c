-- Each extracted skill with the standard skill it spells, one edit allowed from five characters on.
WITH {star},
spelling AS (
    SELECT DISTINCT lower(regexp_replace(s, '^\s+|\s+$', '', 'g')) AS spelling, skill AS standard_skill
    FROM (SELECT unnest([term, skill]) AS s, skill FROM skill_terms WHERE skill IS NOT NULL) WHERE s IS NOT NULL
),
found AS (
    SELECT skill, count(DISTINCT id) AS adverts, lower(regexp_replace(skill, '^\s+|\s+$', '', 'g')) AS whole,
           CASE WHEN contains(skill, ': ') THEN lower(regexp_replace(regexp_replace(skill, '(?s)^.*: ', ''), '^\s+|\s+$', '', 'g')) END AS tail
    FROM silver_skill WHERE skill <> '' GROUP BY skill
),
fit AS (
    SELECT t.text, arg_min({'s': p.standard_skill, 'e': damerau_levenshtein(t.text, p.spelling)},
                           (damerau_levenshtein(t.text, p.spelling), p.standard_skill)) AS best
    FROM (SELECT whole AS text FROM found UNION SELECT tail FROM found WHERE tail IS NOT NULL) t
    JOIN spelling p ON t.text = p.spelling OR (length(t.text) >= 5 AND damerau_levenshtein(t.text, p.spelling) = 1)
    WHERE t.text <> '' AND p.spelling <> '' GROUP BY t.text
)
SELECT f.skill, f.adverts, coalesce(w.best.s, r.best.s) AS standard_skill, CAST(coalesce(w.best.e, r.best.e) AS INTEGER) AS edits
FROM found f LEFT JOIN fit w ON w.text = f.whole LEFT JOIN fit r ON r.text = f.tail
