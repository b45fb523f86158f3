-- The mean spend of those who saw each campaign and of everybody else.
WITH seen AS (
    SELECT DISTINCT campaign_id, customer_id, true AS exposed FROM clean_interactions WHERE impression = 1
), spend AS (
    SELECT c.campaign_id, sum(cents) FILTER (exposed) AS by_exposed, sum(cents) FILTER (exposed IS NULL) AS by_control
    FROM clean_campaigns c
    JOIN purchases p ON p.category = c.campaign_category AND p.day BETWEEN c.start_date AND c.end_date
    LEFT JOIN seen s ON s.campaign_id = c.campaign_id AND s.customer_id = p.customer_id
    WHERE p.customer_id IN (SELECT customer_id FROM raw_customers)
    GROUP BY c.campaign_id
), sizes AS (
    SELECT campaign_id, count(exposed) AS exposed_customers,
           (SELECT count(*) FROM clean_customers) - count(exposed) AS control_customers
    FROM clean_campaigns LEFT JOIN seen USING (campaign_id)
    WHERE campaign_category IS NOT NULL AND start_date <= end_date
    GROUP BY campaign_id
)
SELECT campaign_id, exposed_customers, control_customers,
       coalesce(by_exposed, 0) / 100 / nullif(exposed_customers, 0) AS exposed_mean,
       coalesce(by_control, 0) / 100 / nullif(control_customers, 0) AS control_mean,
       exposed_mean / nullif(control_mean, 0) AS lift
FROM sizes LEFT JOIN spend USING (campaign_id)
