-- Stored rows per table, year and month after loading every trade date.
WITH d AS ({daily_summary}), m AS ({monthly_summary}), t AS ({trend_signals}), a AS ({detect_alerts}),
rows AS (
  SELECT 'daily_summary' AS table_name, year(summary_date) AS year, month(summary_date) AS month FROM d
  UNION ALL SELECT 'monthly_summary', summary_year, summary_month FROM m
  UNION ALL SELECT 'trend_signals', year(analysis_date), month(analysis_date) FROM t
  UNION ALL SELECT 'alerts', year(alert_date), month(alert_date) FROM a)
SELECT table_name, year::INTEGER AS year, month::INTEGER AS month, count(*) AS rows FROM rows GROUP BY ALL
