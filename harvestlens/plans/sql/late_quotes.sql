-- Crawl lag after the trade date per source and trade month.
SELECT source, year(trade_date)::INTEGER AS year, month(trade_date)::INTEGER AS month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(crawl_time AS DATE) - trade_date > 1) AS late_rows,
       max(CAST(crawl_time AS DATE) - trade_date)::INTEGER AS max_lag_days
FROM price_detail GROUP BY ALL
