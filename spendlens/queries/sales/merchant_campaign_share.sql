-- The ten merchants with the highest campaign revenue.
SELECT merchant_id, merchant_name, sum(cents) / 100 AS total_revenue,
       sum(if(campaign_id IS NULL, 0, cents)) / 100 AS campaign_revenue,
       round(1000 * sum(if(campaign_id IS NULL, 0, cents)) / nullif(sum(cents), 0)) / 10 AS campaign_share_pct
FROM purchases JOIN clean_merchants USING (merchant_id)
GROUP BY merchant_id, merchant_name
HAVING sum(cents) > 0
ORDER BY campaign_revenue DESC, merchant_id
LIMIT 10
