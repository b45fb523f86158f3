-- The campaign categories that each customer engaged with.
SELECT DISTINCT customer_id, campaign_category
FROM clean_interactions JOIN clean_campaigns USING (campaign_id)
WHERE engaged = 1 AND campaign_category IS NOT NULL
