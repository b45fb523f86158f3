-- The fifteen campaign months that sort lowest by change in redemption rate.
WITH months AS (
    SELECT campaign_id, strftime(interaction_date, '%Y-%m') AS month, sum(redeemed) AS r, sum(engaged) AS e
    FROM clean_interactions
    GROUP BY ALL
    HAVING e > 0
), paired AS (
    SELECT *, lag(r) OVER earlier AS r0, lag(e) OVER earlier AS e0
    FROM months
    WINDOW earlier AS (PARTITION BY campaign_id ORDER BY month NULLS FIRST)
)
SELECT campaign_id, month, round(10000 * r / e) / 10000 AS redemption_rate, round(10000 * r0 / e0) / 10000 AS prev_rate,
       round(10000 * (r * e0 - r0 * e) / (e * e0)) / 10000 + 0 AS rate_change
FROM paired
ORDER BY rate_change NULLS FIRST, campaign_id, month NULLS FIRST
LIMIT 15
