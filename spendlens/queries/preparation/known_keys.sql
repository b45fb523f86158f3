-- Every id that a record may name.
SELECT 'customer_id' AS column_name, customer_id AS missing_key FROM raw_customers
UNION SELECT 'merchant_id', merchant_id FROM raw_merchants
UNION SELECT 'campaign_id', campaign_id FROM raw_campaigns
