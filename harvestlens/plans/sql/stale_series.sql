-- Series whose last quote by 2025-12-31 is more than 7 days old, with that day's mean.
WITH d AS (SELECT * FROM ({daily_summary}) WHERE summary_date <= DATE '2025-12-31'),
l AS (SELECT product_id, region_id, max(summary_date) AS last_date FROM d GROUP BY ALL)
SELECT l.product_id, l.region_id, l.last_date, (DATE '2025-12-31' - l.last_date)::INTEGER AS gap_days,
       d.avg_price AS last_price
FROM l JOIN d ON d.product_id = l.product_id AND d.region_id = l.region_id AND d.summary_date = l.last_date
WHERE DATE '2025-12-31' - l.last_date > 7
