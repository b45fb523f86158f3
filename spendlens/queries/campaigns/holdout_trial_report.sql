-- Each participation's spend in its two weeks, and then the two arms of each campaign side by side.
WITH bought AS (
    SELECT DISTINCT purchase_id, customer_id, purchase_date, try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS price,
           CASE WHEN discount_amount >= 0 THEN try_cast(discount_amount::VARCHAR AS DECIMAL(18, 2)) END AS discount
    FROM trial_purchases
    WHERE amount >= 0 AND price IS NOT NULL
), outcomes AS (
    SELECT a.assignment_id, a.campaign_id, a.arm = 'Offer' AS got_offer,
           coalesce(sum(price), 0) AS spend, coalesce(sum(discount), 0) AS discount
    FROM trial_assignments a
    LEFT JOIN bought b ON b.customer_id = a.customer_id AND b.purchase_date BETWEEN a.start_date AND a.start_date + 13
    WHERE a.arm IN ('Offer', 'Control') AND a.start_date IS NOT NULL
      AND a.customer_id IN (SELECT customer_id FROM raw_customers)
      AND a.campaign_id IN (SELECT campaign_id FROM raw_campaigns)
    GROUP BY ALL
)
SELECT campaign_id, count(*) FILTER (got_offer) AS offered, count(*) FILTER (NOT got_offer) AS held_out,
       avg(spend) FILTER (got_offer) - avg(spend) FILTER (NOT got_offer) AS lift,
       sqrt(var_samp(spend) FILTER (got_offer) / offered + var_samp(spend) FILTER (NOT got_offer) / held_out) AS std_error,
       lift * offered AS extra_revenue,
       coalesce(sum(discount) FILTER (got_offer), 0)::DOUBLE AS discount_cost,
       (0.15 * extra_revenue - discount_cost) / nullif(discount_cost, 0) AS incremental_roi,
       abs(lift) > 1.96 * std_error AS significant
FROM outcomes
GROUP BY campaign_id
