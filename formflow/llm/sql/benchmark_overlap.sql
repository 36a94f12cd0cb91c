-- Every place in a document at which a window of a benchmark item begins, found by comparing the words from there on.
WITH texts AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'doc' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
), words AS (
    SELECT side, id, text_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), onward AS MATERIALIZED (
    SELECT *, string_agg(word || ' ', '') OVER ten_words AS run
    FROM words
    WINDOW ten_words AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS (
    SELECT id::VARCHAR AS item, word, run, least(n_words, 10) AS size
    FROM onward
    WHERE side = 'item' AND place <= n_words - size + 1
), hits AS (
    SELECT id, item, unnest(range(place, place + size)) AS place
    FROM onward JOIN windows USING (word)
    WHERE side = 'doc' AND starts_with(onward.run, windows.run)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE side = 'doc') LEFT JOIN hits USING (id)
GROUP BY id, n_words
