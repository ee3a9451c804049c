-- The 20 current openings whose texts fit three words best (BM25 over all texts).
WITH {star},
word AS (
    SELECT id, lower(unnest(regexp_extract_all(job_description, '[\p{L}\p{N}]+'))) AS word FROM silver_description WHERE job_description <> ''
),
text AS (
    SELECT id, len(regexp_extract_all(job_description, '[\p{L}\p{N}]+')) AS len, count(*) OVER () AS n_texts,
           avg(len(regexp_extract_all(job_description, '[\p{L}\p{N}]+'))) OVER () AS mean_len
    FROM silver_description WHERE job_description <> ''
),
hit AS (SELECT id, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n FROM word WHERE word IN ('kafka', 'aws', 'pipelines') GROUP BY id, word),
scored AS (
    SELECT id, round(sum(ln(1 + (n_texts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / mean_len))), 6) AS score
    FROM hit JOIN text USING (id)
    WHERE id IN (SELECT id FROM listing_raw WHERE CAST(ext_ts AS DATE) = (SELECT max(CAST(ext_ts AS DATE)) FROM listing_raw))
    GROUP BY id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, id, score FROM scored WHERE score > 0 ORDER BY rank LIMIT 20
