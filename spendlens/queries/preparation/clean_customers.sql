-- Each customer's first record.
SELECT customer_id, age, gender, city, state, coalesce(income_band, 'Unknown') AS income_band,
       employment_type, account_type,
       CASE WHEN regexp_full_match(customer_since, '\d{4}-\d\d?-\d\d?') AND customer_since >= '0001'
            THEN try_cast(customer_since AS DATE) END AS customer_since,
       credit_score_band, preferred_channel
FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_seq) = 1
