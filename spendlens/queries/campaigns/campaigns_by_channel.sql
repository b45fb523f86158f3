-- Campaigns pooled by their planned channel.
SELECT channel, count(*) AS campaigns, sum(p.impressions)::BIGINT AS impressions, sum(p.clicks)::BIGINT AS clicks,
       sum(p.redeemed)::BIGINT AS redeemed, sum(p.engaged)::BIGINT AS engaged,
       sum(round(100 * campaign_revenue)) / 100 AS revenue,
       round(10000 * sum(p.clicks) / nullif(sum(p.impressions), 0)) / 10000 AS ctr,
       round(10000 * sum(p.redeemed) / nullif(sum(p.engaged), 0)) / 10000 AS redemption_rate
FROM campaign_performance p
WHERE channel IS NOT NULL
GROUP BY channel
