WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), lists AS (
    SELECT side, id, regexp_extract_all(
        lower(text), '[^[:space:][:punct:]\x{80}-\x{BF}\x{2000}-\x{2FFF}\x{10000}-\x{3FFFF}]+'
    ) AS words
    FROM texts
), words AS (
    SELECT side, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM lists
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM lists WHERE side = 'item' AND len(words) > 0
), runs AS (
    SELECT side, id, n_words, place,
           [word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w] AS run
    FROM words
    WINDOW w AS (PARTITION BY side, id ORDER BY place)
), shingles AS (
    SELECT DISTINCT side, id, array_to_string(run[1:width], ' ') AS shingle
    FROM runs, widths
    WHERE place + width - 1 <= n_words AND (side = 'document' OR width = least(n_words, 5))
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item'
)
SELECT id AS doc_id, item_id, count(*) / size AS containment
FROM shingles JOIN items USING (shingle) WHERE side = 'document'
GROUP BY id, item_id, size HAVING containment >= 0.8
