-- Every merchant with a normalised category.
SELECT merchant_id, merchant_name, coalesce(v.category, 'Unknown') AS category, city, state, merchant_size,
       CASE WHEN regexp_full_match(onboard_date, '\d{4}-\d\d?-\d\d?') AND onboard_date >= '0001'
            THEN try_cast(onboard_date AS DATE) END AS onboard_date
FROM raw_merchants m
LEFT JOIN category_value_counts v ON v.raw_category = m.category
