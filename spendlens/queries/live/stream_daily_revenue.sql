-- Revenue per day and category once the whole feed has arrived.
SELECT day AS transaction_date, category, count(*) AS transactions, sum(cents) / 100 AS revenue,
       max(load_date) AS last_load_date
FROM purchases
GROUP BY ALL
