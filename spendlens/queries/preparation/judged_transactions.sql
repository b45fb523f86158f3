-- Every raw transaction with its faults and the first rule that it fails, if any.
SELECT *,
       CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d?-\d\d?') AND transaction_date >= '0001'
            THEN try_cast(transaction_date AS DATE) END AS day,
       NOT coalesce(day BETWEEN DATE '2025-08-01' AND DATE '2026-07-31', false) AS bad_date,
       CASE WHEN NOT isnan(transaction_amount) THEN transaction_amount END AS amount,
       NOT coalesce(merchant_id IN (SELECT merchant_id FROM raw_merchants), false) AS bad_merchant,
       campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM raw_campaigns) AS bad_campaign,
       CASE WHEN row_number() OVER (PARTITION BY transaction_id ORDER BY row_seq) > 1 THEN 'duplicate'
            WHEN bad_date THEN 'bad_date'
            WHEN amount < 0 THEN 'negative_amount'
            WHEN amount IS NULL OR amount >= 1e16 THEN 'missing_amount'
            WHEN merchant_id IS NULL OR merchant_id NOT IN (SELECT merchant_id FROM raw_merchants) THEN 'orphan'
            WHEN campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM raw_campaigns) THEN 'orphan'
       END AS reason
FROM raw_transactions
