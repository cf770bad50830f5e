-- Scraped quotes per source and crawl day: rejected, superseded or stored.
WITH v AS ({validate_quotes}), l AS ({ingest_quote_items}),
every AS (
  SELECT source, CAST(coalesce(crawl_time, TIMESTAMP '{now}') AS DATE) AS crawl_date,
         count(*) AS scraped, count(reject_reason) AS rejected
  FROM v GROUP BY ALL),
kept AS (
  SELECT source, product_id, market_id, spec, trade_date, CAST(max(crawl_time) AS DATE) AS crawl_date
  FROM l GROUP BY source, product_id, market_id, spec, trade_date),
stored AS (SELECT source, crawl_date, count(*) AS stored FROM kept GROUP BY ALL)
SELECT source, crawl_date, scraped, rejected,
       scraped - rejected - coalesce(stored, 0) AS superseded, coalesce(stored, 0) AS stored
FROM every LEFT JOIN stored USING (source, crawl_date)
