WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS text_number
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, n_words, place,
           list(word) OVER (PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, text_number, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM texts)
), windows AS (
    SELECT id AS item_id, ahead AS words FROM places WHERE is_item AND (len(ahead) = 10 OR place = 1)
), hits AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(place, place + len(words))) AS hit
    FROM (SELECT id, place, ahead[1:length] AS words
          FROM places, (SELECT DISTINCT len(words) AS length FROM windows) WHERE NOT is_item)
    JOIN windows USING (words)
)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
