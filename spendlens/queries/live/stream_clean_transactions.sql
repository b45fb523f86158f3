-- The purchase table once the whole feed has arrived.
SELECT * FROM clean_transactions
