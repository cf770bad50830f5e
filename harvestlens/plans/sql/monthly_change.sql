-- First and last observed daily price per series and month, and the change.
WITH d AS ({daily_summary})
SELECT product_id, region_id, year(summary_date)::INTEGER AS year, month(summary_date)::INTEGER AS month,
       min(summary_date) AS start_date, max(summary_date) AS end_date,
       first(avg_price ORDER BY summary_date)::DECIMAL(10,2) AS start_price,
       first(avg_price ORDER BY summary_date DESC)::DECIMAL(10,2) AS end_price,
       CASE WHEN first(avg_price ORDER BY summary_date) > 0 THEN
         round(CAST((first(avg_price ORDER BY summary_date DESC) - first(avg_price ORDER BY summary_date)) * 100.0
                    / first(avg_price ORDER BY summary_date) AS DECIMAL(38,10)), 2) END::DECIMAL(15,2) AS change_rate
FROM d GROUP BY ALL
