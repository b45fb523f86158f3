-- Flags per metric and severity.
SELECT metric, severity, count(*) AS flags FROM anomaly_report GROUP BY ALL
