-- The size and mean measures of each segment.
SELECT rfm_segment, count(*) AS customers,
       round(10 * sum(recency_days) / count(*)) / 10 AS avg_recency_days,
       round(10 * sum(frequency) / count(*)) / 10 AS avg_frequency,
       round(sum(round(100 * monetary)) / (10 * count(*))) / 10 AS avg_monetary
FROM rfm_segments
GROUP BY rfm_segment
