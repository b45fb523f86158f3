-- The headline figures over all campaigns.
SELECT count(*) AS campaigns, avg(roi) AS avg_roi, avg(redemption_rate) AS avg_redemption_rate,
       sum(redeemed) / nullif(sum(engaged), 0) AS pooled_redemption_rate,
       coalesce(sum(round(100 * campaign_revenue)) / 100, 0) AS total_campaign_revenue,
       count(*) FILTER (roi > 0) AS positive_roi_campaigns
FROM campaign_performance
