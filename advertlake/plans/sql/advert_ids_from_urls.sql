-- URL without its query, the id it names, and agreement with the carried id.
SELECT fetch_id, split_part(url, '?', 1) AS stripped_url,
       string_split(split_part(url, '?', 1), '/')[-1] AS url_id,
       string_split(split_part(url, '?', 1), '/')[-1] = id AS id_matches
FROM advert_html
