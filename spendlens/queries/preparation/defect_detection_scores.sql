-- Precision and recall of the audit.
SELECT dataset, defect_type,
       count(DISTINCT record_key) FILTER (by_check) AS flagged,
       count(DISTINCT record_key) FILTER (NOT by_check) AS logged,
       flagged + logged - count(DISTINCT record_key) AS matched,
       matched / nullif(flagged, 0) AS precision_rate, matched / nullif(logged, 0) AS recall_rate
FROM defect_sightings
GROUP BY dataset, defect_type
