-- The due and the recorded discount of each campaign purchase.
SELECT transaction_id, campaign_id,
       try_cast(
           if(discount_type = 'Percentage', price::DECIMAL(38, 2) * discount_value * 0.01, discount_value)
           AS DECIMAL(18, 2)
       ) AS due_discount,
       discount AS recorded_discount
FROM purchases JOIN clean_campaigns USING (campaign_id)
