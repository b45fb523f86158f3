-- The months in which the pooled redemption rate fell by 25% or more.
WITH months AS (
    SELECT strftime(interaction_date, '%Y-%m') AS month, sum(redeemed) AS r, sum(engaged) AS e
    FROM clean_interactions
    WHERE interaction_date IS NOT NULL
    GROUP BY month
    HAVING e > 0
)
SELECT 'ALL_CAMPAIGNS' AS entity, 'redemption_rate' AS metric, month AS period,
       round(10000 * r / e) / 10000 AS current_value, round(10000 * r0 / e0) / 10000 AS baseline,
       round(1000 * (r * e0 - r0 * e) / (r0 * e)) / 10 AS pct_change,
       'Redemption rate is ' || -pct_change || '% below that of the month before.' AS reason,
       if(2 * r * e0 <= r0 * e, 'High', 'Medium') AS severity
FROM (SELECT *, lag(r) OVER (ORDER BY month) AS r0, lag(e) OVER (ORDER BY month) AS e0 FROM months)
WHERE r0 > 0 AND 4 * r * e0 <= 3 * r0 * e
