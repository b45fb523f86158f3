-- Each merchant's five most similar merchants, by brute force.
WITH visits AS (
    SELECT customer_id, merchant_id, count(*) OVER (PARTITION BY merchant_id) AS buyers
    FROM (SELECT DISTINCT customer_id, merchant_id FROM purchases)
), pairs AS (
    SELECT a.merchant_id, b.merchant_id AS other_merchant_id, count(*) AS shared_buyers,
           count(*) / (a.buyers + b.buyers - count(*)) AS similarity
    FROM visits a JOIN visits b ON a.customer_id = b.customer_id AND a.merchant_id != b.merchant_id
    GROUP BY a.merchant_id, b.merchant_id, a.buyers, b.buyers
    HAVING count(*) >= 3
)
SELECT merchant_id,
       (row_number() OVER (PARTITION BY merchant_id ORDER BY similarity DESC, other_merchant_id))::INT AS rnk,
       other_merchant_id, shared_buyers, similarity
FROM pairs
QUALIFY rnk <= 5
