-- The moves between segments from one month end to the next.
SELECT month, from_segment, to_segment, count(*) AS customers
FROM (
    SELECT strftime(month_end, '%Y-%m') AS month, rfm_segment AS to_segment,
           coalesce(lag(rfm_segment) OVER (PARTITION BY customer_id ORDER BY month_end), 'New') AS from_segment
    FROM month_end_segments
)
GROUP BY ALL
