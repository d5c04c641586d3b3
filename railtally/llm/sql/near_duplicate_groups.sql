WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_sort(list_distinct([
        array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))
    ])) AS shingles
    FROM worded
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    CASE WHEN shingles = [] THEN doc_id ELSE min(doc_id) OVER (PARTITION BY shingles) END AS class_id
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
