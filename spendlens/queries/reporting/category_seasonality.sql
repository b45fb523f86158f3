-- Each category's monthly purchases on the scale of all purchases.
WITH grid AS (
    SELECT month, count(*) AS overall_transactions,
           unnest((SELECT list(DISTINCT category) FROM purchases)) AS category
    FROM purchases
    GROUP BY month
), cells AS (
    SELECT category, month, count(*) AS category_transactions FROM purchases GROUP BY ALL
)
SELECT category, month, overall_transactions, category_transactions,
       category_transactions * avg(overall_transactions) OVER same / avg(category_transactions) OVER same
           AS scaled_transactions
FROM grid LEFT JOIN cells USING (category, month)
WINDOW same AS (PARTITION BY category)
