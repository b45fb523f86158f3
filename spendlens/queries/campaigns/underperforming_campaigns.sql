-- The eight least redeemed campaigns with at least 30 engagements.
SELECT campaign_id, campaign_category, engaged, redeemed, redemption_rate, roi
FROM campaign_performance
WHERE engaged >= 30
ORDER BY redemption_rate, campaign_id
LIMIT 8
