-- The active campaigns once both feeds have arrived.
SELECT campaign_id, impressions, clicks, engaged, redeemed, campaign_transactions, campaign_revenue, discount_cost,
       ctr, redemption_rate, roi
FROM campaign_performance
WHERE campaign_transactions > 0 OR campaign_id IN (SELECT campaign_id FROM clean_interactions)
