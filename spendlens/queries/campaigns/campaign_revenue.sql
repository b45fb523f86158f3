-- Purchases, revenue and discount of every campaign.
SELECT campaign_id, campaign_name, campaign_category, count(cents) AS campaign_transactions,
       coalesce(sum(cents), 0) / 100 AS campaign_revenue, coalesce(sum(discount_cents), 0) / 100 AS discount_given
FROM raw_campaigns LEFT JOIN purchases USING (campaign_id)
GROUP BY ALL
