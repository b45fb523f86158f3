-- Campaigns pooled by category.
SELECT campaign_category, count(*) AS campaigns, sum(round(100 * campaign_revenue)) / 100 AS revenue,
       sum(p.redeemed)::BIGINT AS redeemed, sum(p.engaged)::BIGINT AS engaged,
       round(10000 * sum(p.redeemed) / nullif(sum(p.engaged), 0)) / 10000 AS redemption_rate
FROM campaign_performance p
WHERE campaign_category IS NOT NULL
GROUP BY campaign_category
