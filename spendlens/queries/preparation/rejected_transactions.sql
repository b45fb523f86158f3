-- The dropped transaction records.
SELECT row_seq, reason, transaction_id, count(*) AS row_count
FROM judged_transactions
WHERE reason IS NOT NULL
GROUP BY ALL
