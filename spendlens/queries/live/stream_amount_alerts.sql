-- The purchases that arrived from February on above the fence of those that arrived before.
WITH fence AS (
    SELECT power(10, q[2] + 3 * (q[2] - q[1])) AS fence
    FROM (
        SELECT quantile_cont(log10(cents / 100), [0.25, 0.75]) AS q
        FROM purchases
        WHERE cents > 0 AND load_date < DATE '2026-02-01'
    )
)
SELECT transaction_id, customer_id, day AS transaction_date, price AS transaction_amount, fence AS baseline,
       if(cents / 100 > 5 * fence, 'High', 'Medium') AS severity
FROM purchases JOIN fence ON cents / 100 > fence
WHERE load_date >= DATE '2026-02-01'
