-- The overlap of every two documents with a shingle in common, and the smallest id that links lead to. Ids are unique.
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along) AS shingle
    FROM words
    WINDOW along AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY position <= greatest(size - 3, 1)
), sets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS here FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, (SELECT count(*) FROM sets WHERE sets.doc_id = reached.doc_id) AS n_shingles,
       min(here) AS component_id, count(*) AS component_size
FROM reached
GROUP BY doc_id
