WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(w), 13) AS size FROM texts WHERE is_item AND len(w) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(w) - size + 2)) AS first_word,
           unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS passage
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(w), 13)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first_word, d.first_word + d.size)) AS word
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
