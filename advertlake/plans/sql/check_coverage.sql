-- Raw listing rows with no raw description, or no raw skill reply.
SELECT "check", violations FROM (
    SELECT 'description' AS "check", CAST(count(*) AS BIGINT) AS violations FROM listing_snapshots
    WHERE id NOT IN (SELECT id FROM description_scrapes WHERE id IS NOT NULL)
    UNION ALL
    SELECT 'skill', CAST(count(*) AS BIGINT) FROM listing_snapshots
    WHERE id NOT IN (SELECT id FROM skill_replies WHERE id IS NOT NULL)
) WHERE violations > 0
