-- Each buyer's recency, frequency and spend.
SELECT customer_id, max(day) AS last_txn, count(*) AS frequency, sum(cents) / 100 AS monetary,
       (DATE '2026-07-31' - max(day))::INT AS recency_days
FROM purchases
GROUP BY customer_id
