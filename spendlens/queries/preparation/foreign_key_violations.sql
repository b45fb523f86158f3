-- The ids that raw records name but that do not exist.
WITH named AS (
    SELECT 'campaigns' AS dataset, 'merchant_id' AS column_name, merchant_id AS missing_key FROM raw_campaigns
    UNION ALL SELECT 'transactions', 'customer_id', customer_id FROM raw_transactions
    UNION ALL SELECT 'transactions', 'merchant_id', merchant_id FROM raw_transactions
    UNION ALL SELECT 'transactions', 'campaign_id', campaign_id FROM raw_transactions
    UNION ALL SELECT 'campaign_interactions', 'customer_id', customer_id FROM raw_campaign_interactions
    UNION ALL SELECT 'campaign_interactions', 'campaign_id', campaign_id FROM raw_campaign_interactions
)
SELECT dataset, column_name, missing_key, count(*) AS row_count
FROM named ANTI JOIN known_keys USING (column_name, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
