-- Repeated primary keys and nulls in required columns of the raw tables.
WITH ids (dataset, column_name, record_key) AS (
    SELECT 'customers', 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'merchants', 'merchant_id', merchant_id FROM raw_merchants
    UNION ALL SELECT 'campaigns', 'campaign_id', campaign_id FROM raw_campaigns
    UNION ALL SELECT 'transactions', 'transaction_id', transaction_id FROM raw_transactions
    UNION ALL SELECT 'campaign_interactions', 'interaction_id', interaction_id FROM raw_campaign_interactions
), required (dataset, record_key, column_name, is_missing) AS (
    SELECT 'transactions', transaction_id,
           unnest(['customer_id', 'merchant_id', 'transaction_date', 'transaction_amount']),
           unnest([customer_id IS NULL, merchant_id IS NULL, transaction_date IS NULL, amount IS NULL])
    FROM judged_transactions
    UNION ALL
    SELECT 'campaign_interactions', interaction_id,
           unnest(['customer_id', 'campaign_id']), unnest([customer_id IS NULL, campaign_id IS NULL])
    FROM raw_campaign_interactions
)
SELECT dataset, 'primary_key' AS check_name, column_name, record_key, count(*) - 1 AS row_count
FROM ids GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT dataset, 'not_null', column_name, record_key, count(*) FROM required WHERE is_missing GROUP BY ALL
