-- Each dated redemption with the earliest purchase in the week from it.
SELECT interaction_id, i.customer_id, i.campaign_id, transaction_id, price AS transaction_amount,
       (day - interaction_date)::INT AS days_to_purchase
FROM clean_interactions i
LEFT JOIN purchases p
    ON p.customer_id = i.customer_id AND p.campaign_id = i.campaign_id AND day - interaction_date BETWEEN 0 AND 7
WHERE redeemed = 1 AND interaction_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY day, transaction_id) = 1
