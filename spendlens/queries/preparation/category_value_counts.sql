-- Each spelling of a merchant category and the category that it stands for.
WITH spellings AS (
    SELECT lower(category) AS spelling, category FROM categories
    UNION ALL VALUES ('diningg', 'Dining'), ('shoping', 'Shopping'), ('electronic', 'Electronics')
)
SELECT m.category AS raw_category, count(*) AS merchants, coalesce(s.category, 'Unknown') AS category
FROM raw_merchants m
LEFT JOIN spellings s ON s.spelling = translate(
    regexp_replace(m.category, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)
WHERE m.category IS NOT NULL
GROUP BY m.category, s.category
