-- The control totals of the fact table.
SELECT * EXCLUDE (rfm_segment) FROM segment_activity WHERE rfm_segment = 'All'
