-- Alerts per date, level and type over the standard window (all of 2024-2025).
SELECT alert_date, alert_level, alert_type, count(*) AS alerts
FROM ({detect_alerts})
WHERE alert_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
GROUP BY ALL
