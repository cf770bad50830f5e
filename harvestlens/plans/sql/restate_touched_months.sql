-- Months holding rows crawled after 2025-11-15, with new rows and daily rows to recompute.
WITH n AS (SELECT year(trade_date)::INTEGER AS year, month(trade_date)::INTEGER AS month, count(*) AS new_rows
           FROM price_detail WHERE crawl_time > TIMESTAMP '2025-11-15 00:00:00' GROUP BY ALL),
d AS (SELECT year(trade_date)::INTEGER AS year, month(trade_date)::INTEGER AS month,
             count(DISTINCT (product_id, region_id, trade_date)) AS daily_rows
      FROM price_detail GROUP BY ALL)
SELECT n.year, n.month, n.new_rows, d.daily_rows FROM n JOIN d USING (year, month)
