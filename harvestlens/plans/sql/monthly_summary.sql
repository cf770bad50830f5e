-- Monthly summary per series from the daily summary (days weigh equally).
WITH d AS ({daily_summary})
SELECT year(summary_date)::INTEGER AS summary_year, month(summary_date)::INTEGER AS summary_month,
       product_id, region_id,
       round(CAST(avg(avg_price) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS month_avg_price,
       max(max_price)::DECIMAL(10,2) AS month_max_price,
       min(min_price)::DECIMAL(10,2) AS month_min_price,
       first(avg_price ORDER BY summary_date)::DECIMAL(10,2) AS month_start_price,
       first(avg_price ORDER BY summary_date DESC)::DECIMAL(10,2) AS month_end_price,
       CASE WHEN first(avg_price ORDER BY summary_date) > 0 THEN
         round(CAST((first(avg_price ORDER BY summary_date DESC) - first(avg_price ORDER BY summary_date)) * 100.0
                    / first(avg_price ORDER BY summary_date) AS DECIMAL(38,10)), 2) END::DECIMAL(15,2) AS month_change_rate,
       sum(total_volume)::DECIMAL(15,2) AS total_volume
FROM d GROUP BY ALL
