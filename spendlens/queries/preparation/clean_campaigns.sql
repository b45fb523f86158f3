-- Every campaign with typed dates and amounts.
SELECT campaign_id, campaign_name, campaign_category, merchant_id,
       CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d?-\d\d?') AND start_date >= '0001'
            THEN try_cast(start_date AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d?-\d\d?') AND end_date >= '0001'
            THEN try_cast(end_date AS DATE) END AS end_date,
       target_segment, discount_type,
       try_cast(discount_value::VARCHAR AS DECIMAL(18, 2)) AS discount_value,
       try_cast(campaign_budget::VARCHAR AS DECIMAL(18, 2)) AS campaign_budget,
       channel
FROM raw_campaigns
