-- Revenue and league position per category.
SELECT category, count(*) AS transactions, sum(cents) / 100 AS revenue,
       (dense_rank() OVER (ORDER BY sum(cents) DESC))::INT AS revenue_dense_rank
FROM purchases
GROUP BY category
