-- Repeat and one-time buyers.
SELECT sum((n > 1)::INT)::BIGINT AS repeat_customers, sum((n = 1)::INT)::BIGINT AS one_time_customers,
       round(1000 * sum((n > 1)::INT) / nullif(count(*), 0)) / 10 AS repeat_rate_pct
FROM (SELECT count(*) AS n FROM purchases GROUP BY customer_id)
