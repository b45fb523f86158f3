-- The buyers and revenue of each month, by the month in which those buyers first bought.
WITH cohorts AS (
    SELECT customer_id, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_buyers
    FROM purchases
    GROUP BY customer_id
)
SELECT cohort, month, datediff('month', (cohort || '-01')::DATE, min(day))::INTEGER AS months_since_first,
       cohort_buyers, count(DISTINCT customer_id) AS buyers, sum(cents) / 100 AS revenue,
       buyers / cohort_buyers AS retention
FROM purchases JOIN cohorts USING (customer_id)
GROUP BY cohort, month, cohort_buyers
