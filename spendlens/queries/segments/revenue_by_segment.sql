-- Revenue in whole currency units per segment.
SELECT rfm_segment, round(revenue) AS revenue, customers FROM rfm_summary
