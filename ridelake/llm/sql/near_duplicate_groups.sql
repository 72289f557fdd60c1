WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n_shingles, min(member) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
