-- The three merchant names with the highest revenue in each category.
SELECT category, merchant_name, sum(cents) / 100 AS revenue,
       (row_number() OVER (PARTITION BY category ORDER BY sum(cents) DESC, merchant_name NULLS LAST))::INT AS rnk
FROM purchases JOIN clean_merchants USING (merchant_id, category)
GROUP BY category, merchant_name
QUALIFY rnk <= 3
