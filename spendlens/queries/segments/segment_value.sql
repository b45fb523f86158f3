-- Customers on file and their revenue per segment.
SELECT coalesce(s.rfm_segment, 'Unsegmented') AS rfm_segment, count(DISTINCT customer_id) AS customers,
       sum(cents) / 100 AS revenue, round(sum(cents) / customers) / 100 AS avg_customer_value
FROM clean_customers LEFT JOIN rfm_segments s USING (customer_id) LEFT JOIN purchases USING (customer_id)
GROUP BY s.rfm_segment
