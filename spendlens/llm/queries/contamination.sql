WITH texts AS (
    SELECT row_number() OVER () AS place, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT place, is_item, id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY place ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), windows AS (
    SELECT id::VARCHAR AS item, run FROM runs WHERE is_item AND len(run) = least(size, 10)
), candidates AS (
    SELECT place, position, run[:width] AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS width FROM runs WHERE NOT is_item)
), hits AS (
    SELECT place, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT place, item, unnest(range(position, position + len(run))) AS word FROM candidates JOIN windows USING (run))
    GROUP BY place
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.place IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (place)
WHERE NOT is_item
