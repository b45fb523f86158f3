-- Amounts and buyers' totals in bins 500 wide.
SELECT measure, (cents // 50000 * 500)::BIGINT AS bin_start, count(*) AS row_count
FROM (
    SELECT 'transaction_amount' AS measure, cents FROM purchases
    UNION ALL SELECT 'monetary', sum(cents) FROM purchases GROUP BY customer_id
)
GROUP BY ALL
