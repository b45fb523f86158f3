-- One row for each raw row and check that it fails, with what to show of it.
WITH records AS (
    SELECT 'customers' AS dataset, customer_id AS record_key, to_json(r) AS record
    FROM (SELECT * EXCLUDE (row_seq) FROM raw_customers) r
    UNION ALL
    SELECT 'merchants' AS dataset, merchant_id AS record_key, to_json(r) AS record
    FROM (SELECT * FROM raw_merchants) r
    UNION ALL
    SELECT 'campaigns' AS dataset, campaign_id AS record_key, to_json(r) AS record
    FROM (SELECT *
             REPLACE (if(isnan(discount_value), NULL, discount_value) AS discount_value,
                      if(isnan(campaign_budget), NULL, campaign_budget) AS campaign_budget) FROM raw_campaigns) r
    UNION ALL
    SELECT 'transactions' AS dataset, transaction_id AS record_key, to_json(r) AS record
    FROM (SELECT * EXCLUDE (row_seq, load_date, campaign_id)
             REPLACE (if(isnan(transaction_amount), NULL, transaction_amount) AS transaction_amount,
                      if(isnan(discount_amount), NULL, discount_amount) AS discount_amount) FROM raw_transactions) r
    UNION ALL
    SELECT 'campaign_interactions' AS dataset, interaction_id AS record_key, to_json(r) AS record
    FROM (SELECT * EXCLUDE (row_seq, load_date) FROM raw_campaign_interactions) r
), fence AS (
    SELECT q[2] + 3 * (q[2] - q[1]) AS fence
    FROM (
        SELECT quantile_cont(amount, [0.25, 0.75]) AS q FROM judged_transactions WHERE amount > 0 AND isfinite(amount)
    )
), transaction_issues (column_name, issue, record_key, text, number) AS (
    SELECT 'transaction_id', 'duplicate_id', transaction_id, NULL::VARCHAR, NULL::DOUBLE
    FROM judged_transactions WHERE reason = 'duplicate'
    UNION ALL SELECT '(all)', 'duplicate_row', transaction_id, NULL, NULL FROM judged_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, customer_id, merchant_id, campaign_id, transaction_date, amount,
                     payment_channel, city, is_campaign_transaction,
                     if(isnan(discount_amount), NULL, discount_amount)
    ) > 1
    UNION ALL SELECT 'merchant_id', 'orphan_fk', transaction_id, merchant_id, NULL
    FROM judged_transactions WHERE bad_merchant
    UNION ALL SELECT 'campaign_id', 'orphan_fk', transaction_id, campaign_id, NULL
    FROM judged_transactions WHERE bad_campaign
    UNION ALL SELECT 'transaction_date', 'invalid_date', transaction_id, NULL, NULL
    FROM judged_transactions WHERE bad_date
    UNION ALL SELECT 'transaction_amount', 'negative_amount', transaction_id, NULL, amount
    FROM judged_transactions WHERE amount < 0
    UNION ALL SELECT 'transaction_amount', 'zero_amount', transaction_id, NULL, NULL
    FROM judged_transactions WHERE amount = 0
    UNION ALL SELECT 'transaction_amount', 'extreme_value_flag', transaction_id, NULL, (SELECT fence FROM fence)
    FROM judged_transactions WHERE amount > (SELECT fence FROM fence)
)
SELECT 'transactions' AS dataset, * FROM transaction_issues
UNION ALL
SELECT 'merchants', 'category', 'invalid_category', merchant_id, category, NULL
FROM raw_merchants ANTI JOIN categories USING (category)
UNION ALL
SELECT dataset, column_name, 'missing_value', record_key, NULL, NULL
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
WHERE json_type(record, column_name) = 'NULL'
