WITH
lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
),
trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines),
judged AS (
    SELECT *, content != '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS goes FROM trimmed
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), any_value(text[:0])) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
