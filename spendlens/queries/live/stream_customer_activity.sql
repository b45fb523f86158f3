-- Each buyer's history once the whole feed has arrived.
SELECT customer_id, last_txn, frequency, monetary, f.favourite_category, favourite_count
FROM rfm_measures JOIN favourite_category f USING (customer_id)
