-- Each purchase's own campaign, or the lowest one live in its category on its day.
SELECT transaction_id, coalesce(p.campaign_id, min(c.campaign_id)) AS campaign_id,
       CASE WHEN p.campaign_id IS NOT NULL THEN 'existing'
            WHEN count(c.campaign_id) > 0 THEN 'attributed'
            ELSE 'none' END AS attribution
FROM purchases p
LEFT JOIN clean_campaigns c ON c.campaign_category = p.category AND p.day BETWEEN c.start_date AND c.end_date
GROUP BY transaction_id, p.campaign_id
