-- The campaigns with high redemption on a real base.
SELECT campaign_id, engaged, redeemed, redemption_rate
FROM campaign_funnel
WHERE engaged >= 50 AND redemption_rate >= 0.5
