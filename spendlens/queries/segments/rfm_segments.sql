-- Every buyer's scores and segment at the end of the window.
SELECT * EXCLUDE (month_end) FROM month_end_segments WHERE month_end = DATE '2026-07-31'
