-- Each month's revenue against that of the month before.
SELECT month, total / 100 AS revenue, previous / 100 AS prev_month_revenue, (total - previous) / 100 AS mom_change,
       round(10000 * (total - previous) / nullif(previous, 0)) / 100 AS mom_growth_pct
FROM (
    SELECT month, sum(cents) AS total, lag(sum(cents)) OVER (ORDER BY month) AS previous
    FROM purchases
    GROUP BY month
)
