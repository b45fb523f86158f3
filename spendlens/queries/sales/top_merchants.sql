-- The ten merchants with the highest revenue.
SELECT merchant_id, merchant_name, category, sum(cents) / 100 AS revenue, count(*) AS transactions
FROM purchases JOIN clean_merchants USING (merchant_id, category)
GROUP BY ALL
ORDER BY revenue DESC, merchant_id
LIMIT 10
