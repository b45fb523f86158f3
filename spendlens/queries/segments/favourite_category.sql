-- Each buyer's most frequent category.
SELECT customer_id, (sum(count(*)) OVER (PARTITION BY customer_id))::BIGINT AS transactions,
       category AS favourite_category, count(*) AS favourite_count
FROM purchases
GROUP BY customer_id, category
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
