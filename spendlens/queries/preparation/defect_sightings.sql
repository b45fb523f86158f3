-- The audit's findings and the defect log's entries in one table, by defect type.
SELECT dataset, record_key, true AS by_check,
       CASE issue WHEN 'extreme_value_flag' THEN 'extreme_value'
                  WHEN 'invalid_date' THEN 'bad_date'
                  WHEN 'duplicate_id' THEN 'duplicate_row'
                  ELSE issue END AS defect_type
FROM quality_findings
WHERE issue != 'zero_amount'
UNION ALL
SELECT dataset, record_key, false, defect_type FROM defect_log
