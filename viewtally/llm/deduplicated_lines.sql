WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS MATERIALIZED (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row_no, doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM docs)
), common AS (
    SELECT key, true AS dropped FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT row_no) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY row_no, doc_id
