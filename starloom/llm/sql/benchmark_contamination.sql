-- Per document, the words that lie in a run of ten words of a benchmark item, or in a whole
-- shorter item, and the items that occur.
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, NULL, item_id::VARCHAR, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, row_id, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), runs AS MATERIALIZED (
    SELECT row_id, item_id, place, list(word) OVER ten_words AS words
    FROM (SELECT text_id, row_id, item_id, unnest(words) AS word,
        generate_subscripts(words, 1) AS place FROM worded)
    WINDOW ten_words AS (
        PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), item_windows AS (
    SELECT item_id, len(words) AS width, words AS passage
    FROM runs WHERE row_id IS NULL AND (len(words) = 10 OR place = 1)
), document_windows AS (
    SELECT row_id, width, place AS first_word, words[1:width] AS passage
    FROM runs, (SELECT DISTINCT width FROM item_windows) WHERE row_id IS NOT NULL
), hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT row_id, item_id, unnest(range(first_word, first_word + width)) AS word
        FROM document_windows JOIN item_windows USING (width, passage))
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row_id) WHERE row_id IS NOT NULL
