WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), starts AS (
    SELECT is_item, id, len(words) AS n_words, generate_subscripts(words, 1) AS start,
           unnest(list_transform(words, lambda word, at_word: words[at_word:at_word + 12])) AS next_words
    FROM texts
), windows AS (
    SELECT DISTINCT id AS item_id, next_words AS words FROM starts WHERE is_item AND len(next_words) = least(n_words, 13)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + len(words))) AS word
    FROM starts JOIN windows ON next_words[1] = words[1] AND next_words[:len(words)] = words
    WHERE NOT is_item
)
SELECT id AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
