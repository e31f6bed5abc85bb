WITH items AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width, unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)])
        AS passage
    FROM items WHERE width > 0
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), runs AS (
    SELECT row_no, start, list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
        AS run
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)
), passages AS (
    SELECT row_no, start, width, array_to_string(run[:width], ' ') AS passage
    FROM runs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(run)
), hits AS (
    SELECT row_no, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT row_no, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS position
        FROM passages JOIN windows USING (passage, width))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
