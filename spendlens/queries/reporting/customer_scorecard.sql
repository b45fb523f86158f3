-- The headline figures about customers in one row.
SELECT (SELECT count(DISTINCT customer_id) FROM raw_customers) AS total_customers,
       (SELECT count(DISTINCT customer_id) FROM purchases) AS active_customers,
       (SELECT repeat_rate_pct FROM repeat_customers) AS repeat_customer_rate_pct,
       (SELECT avg(avg_customer_value) FROM rfm_summary) AS avg_customer_value
