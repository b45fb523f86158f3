-- Funnel totals and rates per channel of contact.
SELECT channel, sum(impression)::BIGINT AS impressions, sum(click)::BIGINT AS clicks,
       sum(i.redeemed)::BIGINT AS redeemed,
       round(10000 * sum(click) / nullif(sum(impression), 0)) / 10000 AS ctr,
       round(10000 * sum(i.redeemed) / nullif(sum(engaged), 0)) / 10000 AS redemption_rate
FROM clean_interactions i
GROUP BY channel
