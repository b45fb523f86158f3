-- The rows of each dataset before and after cleaning.
SELECT 'customers' AS dataset, (SELECT count(*) FROM raw_customers) AS raw_rows,
       (SELECT count(*) FROM clean_customers) AS clean_rows
UNION ALL
SELECT 'merchants', (SELECT count(*) FROM raw_merchants),
       (SELECT count(*) FROM clean_merchants)
UNION ALL
SELECT 'campaigns', (SELECT count(*) FROM raw_campaigns),
       (SELECT count(*) FROM clean_campaigns)
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM raw_transactions),
       (SELECT count(*) FROM clean_transactions)
UNION ALL
SELECT 'campaign_interactions', (SELECT count(*) FROM raw_campaign_interactions),
       (SELECT count(*) FROM clean_interactions)
