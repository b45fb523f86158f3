-- The purchases with their cities filled in.
SELECT transaction_id, customer_id, merchant_id, campaign_id, day AS transaction_date, price AS transaction_amount,
       payment_channel, coalesce(p.city, c.city, 'Unknown') AS city,
       (campaign_id IS NOT NULL)::INT AS is_campaign_transaction, discount AS discount_amount
FROM purchases p
LEFT JOIN clean_customers c USING (customer_id)
