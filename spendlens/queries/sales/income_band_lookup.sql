-- The income band of each customer id in the interaction feed.
SELECT DISTINCT customer_id, coalesce(income_band, 'Not found') AS income_band
FROM raw_campaign_interactions LEFT JOIN clean_customers USING (customer_id)
WHERE customer_id IS NOT NULL
