-- The purchases above the fence on the log scale.
WITH fence AS (
    SELECT power(10, q[2] + 3 * (q[2] - q[1])) AS fence
    FROM (
        SELECT quantile_cont(log10(cents / 100), [0.25, 0.75]) AS q
        FROM purchases
        WHERE cents > 0
    )
)
SELECT transaction_id AS entity, 'transaction_amount' AS metric, day::VARCHAR AS period, cents / 100 AS current_value,
       round(fence, 2) AS baseline, round(cents / fence - 100, 1) AS pct_change,
       'The amount is out of all proportion to ordinary purchases.' AS reason,
       if(cents / 100 > 5 * fence, 'High', 'Medium') AS severity
FROM purchases JOIN fence ON cents / 100 > fence
