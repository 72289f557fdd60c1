WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT found.id AS doc_id, item.id::VARCHAR AS item_id,
        unnest(range(found.start, found.start + found.width)) AS position
    FROM runs found JOIN runs item USING (run)
    WHERE item.is_item AND NOT found.is_item
), totals AS (
    SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT position) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM worded LEFT JOIN hits ON id = doc_id
    WHERE NOT is_item
    GROUP BY id
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM totals
