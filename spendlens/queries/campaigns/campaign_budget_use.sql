-- Each campaign's discounts against its budget, and the first day by whose end they were above it.
WITH payments AS (
    SELECT campaign_id, transaction_date, discount_amount,
           sum(coalesce(discount_amount, 0)) OVER (PARTITION BY campaign_id ORDER BY transaction_date) AS so_far
    FROM clean_transactions
)
SELECT campaign_id, campaign_budget, coalesce(sum(discount_amount), 0)::DOUBLE AS discount_cost,
       min(transaction_date) FILTER (so_far > campaign_budget) AS exceeded_on,
       discount_cost / nullif(campaign_budget, 0)::DOUBLE AS budget_share
FROM clean_campaigns LEFT JOIN payments USING (campaign_id)
GROUP BY campaign_id, campaign_budget
