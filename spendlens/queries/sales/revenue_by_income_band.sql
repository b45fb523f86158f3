-- Customers and their purchases per income band.
SELECT income_band, count(DISTINCT customer_id) AS customers, count(cents) AS transactions,
       sum(cents) / 100 AS revenue, round(sum(cents) / nullif(count(cents), 0)) / 100 AS avg_txn_value
FROM clean_customers LEFT JOIN purchases USING (customer_id)
GROUP BY income_band
