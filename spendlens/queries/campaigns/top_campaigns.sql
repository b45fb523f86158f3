-- The ten campaigns with the highest revenue.
SELECT campaign_id, campaign_name, campaign_category, redeemed, engaged, redemption_rate, campaign_revenue,
       discount_cost, roi
FROM campaign_performance
ORDER BY campaign_revenue DESC, campaign_id
LIMIT 10
