-- The months in which a merchant's revenue fell by 30% or more.
SELECT merchant_id, month, total / 100 AS current_value, previous / 100 AS baseline,
       round(1000 * (total - previous) / previous) / 10 AS pct_change,
       if(100 * total <= 40 * previous, 'High', 'Medium') AS severity
FROM (
    SELECT merchant_id, month, sum(cents) AS total,
           lag(sum(cents)) OVER (PARTITION BY merchant_id ORDER BY month) AS previous
    FROM purchases
    GROUP BY merchant_id, month
)
WHERE previous > 0 AND 100 * total <= 70 * previous
