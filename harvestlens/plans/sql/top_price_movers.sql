-- Per region, the 10 products with the highest change rate in December 2025.
WITH d AS ({daily_summary}),
m AS (
  SELECT product_id, region_id,
         first(avg_price ORDER BY summary_date) AS sp, first(avg_price ORDER BY summary_date DESC) AS ep
  FROM d WHERE year(summary_date) = 2025 AND month(summary_date) = 12 GROUP BY ALL),
r AS (SELECT product_id, region_id,
             round(CAST((ep - sp) * 100.0 / sp AS DECIMAL(38,10)), 2)::DECIMAL(15,2) AS rate
      FROM m WHERE sp > 0 AND ep IS NOT NULL)
SELECT region_id, rank, product_id, month_change_rate FROM (
  SELECT region_id, (row_number() OVER (PARTITION BY region_id ORDER BY rate DESC, product_id))::INTEGER AS rank,
         product_id, rate AS month_change_rate FROM r)
WHERE rank <= 10
