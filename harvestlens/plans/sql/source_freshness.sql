-- Per source, as of 2025-12-31: newest trade date and crawl, and last-week volume.
SELECT source, max(trade_date) AS last_trade_date, max(crawl_time) AS last_crawl,
       count(*) FILTER (WHERE trade_date >= DATE '2025-12-25') AS rows_last_7_days,
       (DATE '2025-12-31' - max(trade_date))::INTEGER AS days_since
FROM price_detail WHERE trade_date <= DATE '2025-12-31' GROUP BY ALL
