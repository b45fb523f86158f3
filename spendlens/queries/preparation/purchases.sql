-- The kept transactions with their month and category, and their money also as whole cents.
SELECT t.transaction_id, t.customer_id, t.merchant_id, t.campaign_id, t.payment_channel, t.city, t.load_date,
       t.day, strftime(t.day, '%Y-%m') AS month, m.category,
       try_cast(t.transaction_amount::VARCHAR AS DECIMAL(18, 2)) AS price,
       if(t.campaign_id IS NULL, 0, try_cast(t.discount_amount::VARCHAR AS DECIMAL(18, 2))) AS discount,
       (price::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
       (discount::DECIMAL(30, 2) * 100)::HUGEINT AS discount_cents
FROM judged_transactions t
JOIN clean_merchants m USING (merchant_id)
WHERE t.reason IS NULL
