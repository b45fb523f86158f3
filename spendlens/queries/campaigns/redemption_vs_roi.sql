-- Redemption beside return for every campaign.
SELECT campaign_id, campaign_name, redemption_rate, roi, campaign_revenue, (roi > 0) IS TRUE AS profitable
FROM campaign_performance
