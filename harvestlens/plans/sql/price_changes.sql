-- Day-over-day change of each series' daily mean against its previous priced date.
WITH d AS (SELECT * FROM ({daily_summary}) WHERE avg_price IS NOT NULL),
l AS (SELECT *, lag(avg_price) OVER (PARTITION BY product_id, region_id ORDER BY summary_date) AS prev FROM d)
SELECT product_id || '_' || region_id || '_' || strftime(summary_date, '%Y%m%d') AS change_id,
       product_id, region_id, summary_date AS trade_date,
       prev::DECIMAL(10,2) AS prev_price, avg_price::DECIMAL(10,2) AS curr_price,
       (avg_price - prev)::DECIMAL(10,2) AS price_change,
       CASE WHEN prev > 0 THEN round(CAST((avg_price - prev) * 100.0 / prev AS DECIMAL(38,10)), 2) END::DECIMAL(15,2) AS price_change_rate,
       CASE WHEN avg_price > prev THEN 'rising' WHEN avg_price < prev THEN 'falling' ELSE 'unchanged' END AS change_type
FROM l WHERE prev IS NOT NULL
