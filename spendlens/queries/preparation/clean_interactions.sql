-- Each interaction's first record, if it is no orphan, with its funnel repaired.
SELECT interaction_id, customer_id, campaign_id,
       CASE WHEN regexp_full_match(i.interaction_date, '\d{4}-\d\d?-\d\d?') AND i.interaction_date >= '0001'
            THEN try_cast(i.interaction_date AS DATE) END AS interaction_date,
       channel,
       coalesce(i.impression = 1, false)::INT AS impression,
       coalesce(i.impression = 1 AND i.click = 1, false)::INT AS click,
       coalesce(i.click = 1 AND i.engaged = 1, false)::INT AS engaged,
       coalesce(i.click = 1 AND i.engaged = 1 AND i.redeemed = 1, false)::INT AS redeemed
FROM (
    SELECT * FROM raw_campaign_interactions
    QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY row_seq) = 1
) i
WHERE customer_id IN (SELECT customer_id FROM raw_customers)
  AND campaign_id IN (SELECT campaign_id FROM raw_campaigns)
