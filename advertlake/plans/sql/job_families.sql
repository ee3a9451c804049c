-- Each advert's family: the shortest whole title of two to four words, borne by
-- at least five adverts, that its newest title contains; else its own wording.
WITH {star},
worded AS (
    SELECT id, title, coalesce(array_to_string(list_filter(
        regexp_split_to_array(lower(title), '[^\p{L}\p{N}+#.]+'), lambda w: w <> ''), ' '), '') AS wording
    FROM newest_title
),
wordings AS (SELECT wording, count(*) AS adverts FROM worded GROUP BY wording),
names AS (
    SELECT wording AS phrase, adverts FROM wordings
    WHERE adverts >= 5 AND len(string_split(wording, ' ')) BETWEEN 2 AND 4
),
families AS (
    SELECT w.wording, coalesce(arg_min(n.phrase, (len(string_split(n.phrase, ' ')), -n.adverts, n.phrase)), w.wording) AS family
    FROM wordings w LEFT JOIN names n ON contains(' ' || w.wording || ' ', ' ' || n.phrase || ' ')
    GROUP BY w.wording
)
SELECT id, title, family AS job_family, count(*) OVER (PARTITION BY family) AS family_adverts
FROM worded JOIN families USING (wording)
