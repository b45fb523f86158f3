-- Purchases and campaign use per segment and overall.
SELECT coalesce(s.rfm_segment, 'All') AS rfm_segment, count(*) AS transactions,
       coalesce(sum(cents), 0) / 100 AS revenue, count(campaign_id) AS campaign_transactions,
       revenue / nullif(count(*), 0) AS avg_amount
FROM purchases JOIN rfm_segments s USING (customer_id)
GROUP BY ROLLUP (s.rfm_segment)
