-- Per product and date: spread of regional daily means and the cheapest region.
WITH d AS (SELECT * FROM ({daily_summary}) WHERE avg_price IS NOT NULL)
SELECT product_id, summary_date, count(*) AS regions,
       min(avg_price)::DECIMAL(10,2) AS min_price, max(avg_price)::DECIMAL(10,2) AS max_price,
       (max(avg_price) - min(avg_price))::DECIMAL(10,2) AS spread,
       CASE WHEN min(avg_price) > 0 THEN round(CAST((max(avg_price) - min(avg_price)) * 100.0 / min(avg_price) AS DECIMAL(38,10)), 2) END::DECIMAL(15,2) AS spread_pct,
       first(region_id ORDER BY avg_price, region_id) AS cheapest_region
FROM d GROUP BY ALL
