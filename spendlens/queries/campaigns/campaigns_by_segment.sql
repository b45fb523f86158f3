-- Campaign purchases per customer segment.
SELECT rfm_segment, count(*) AS campaign_transactions, sum(cents) / 100 AS campaign_revenue,
       count(DISTINCT customer_id) AS customers
FROM purchases JOIN rfm_segments USING (customer_id)
WHERE campaign_id IS NOT NULL
GROUP BY rfm_segment
