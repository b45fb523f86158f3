-- The dashboard's measures for every combination of its three filters.
WITH facts AS (
    SELECT * REPLACE (coalesce(income_band, 'Unknown') AS income_band) FROM fact_transactions
), buyers AS (
    SELECT income_band, category, rfm_segment, count(*) AS bought, sum(transaction_amount) AS spent,
           sum(transaction_amount) FILTER (campaign_id IS NOT NULL) AS spent_under_campaign
    FROM facts
    GROUP BY customer_id, CUBE (income_band, category, rfm_segment)
)
SELECT income_band, category, rfm_segment, sum(spent)::DOUBLE AS revenue, sum(bought)::BIGINT AS transactions,
       count(*) AS active_customers, revenue / transactions AS avg_transaction_value,
       sum(spent_under_campaign)::DOUBLE AS campaign_revenue, count(*) FILTER (bought > 1) / count(*) AS repeat_rate
FROM buyers
GROUP BY income_band, category, rfm_segment
