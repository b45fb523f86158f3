-- The months in which campaign revenue fell by 30% or more.
SELECT 'ALL_CAMPAIGNS' AS entity, 'campaign_revenue' AS metric, month AS period,
       total / 100 AS current_value, previous / 100 AS baseline,
       round(1000 * (total - previous) / previous) / 10 AS pct_change,
       'Campaign revenue is ' || -pct_change || '% below that of the month before.' AS reason,
       if(100 * total <= 40 * previous, 'High', 'Medium') AS severity
FROM (
    SELECT month, sum(cents) AS total, lag(sum(cents)) OVER (ORDER BY month) AS previous
    FROM purchases
    WHERE campaign_id IS NOT NULL
    GROUP BY month
)
WHERE previous > 0 AND 100 * total <= 70 * previous
