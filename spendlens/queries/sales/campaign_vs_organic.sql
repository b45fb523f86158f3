-- Purchases with and without a campaign.
SELECT if(campaign_id IS NULL, 'Non-campaign', 'Campaign') AS txn_type, count(*) AS transactions,
       sum(cents) / 100 AS revenue, round(sum(cents) / count(*)) / 100 AS avg_value
FROM purchases
GROUP BY txn_type
