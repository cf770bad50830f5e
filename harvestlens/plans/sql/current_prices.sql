-- Latest daily summary of every series at or before 2025-12-31.
WITH d AS (SELECT * FROM ({daily_summary}) WHERE summary_date <= DATE '2025-12-31')
SELECT product_id, region_id, summary_date, avg_price, max_price, min_price, total_volume, market_count
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, region_id ORDER BY summary_date DESC) AS k FROM d)
WHERE k = 1
