-- Campaign purchases per month.
SELECT month, count(*) AS campaign_transactions, sum(cents) / 100 AS campaign_revenue,
       coalesce(sum(discount_cents), 0) / 100 AS discount_cost
FROM purchases
WHERE campaign_id IS NOT NULL
GROUP BY month
