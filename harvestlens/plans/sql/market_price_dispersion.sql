-- Cross-market price dispersion per product, region and day (market means first).
WITH m AS (
  SELECT product_id, region_id, trade_date, market_id, CAST(avg(avg_price) AS DOUBLE) AS m
  FROM price_detail WHERE avg_price IS NOT NULL
  GROUP BY product_id, region_id, trade_date, market_id),
a AS (
  SELECT product_id, region_id, trade_date, count(*) AS markets, avg(m) AS mean, stddev_samp(m) AS sd
  FROM m GROUP BY ALL)
SELECT product_id, region_id, trade_date, markets,
       round(CAST(mean AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS mean_price,
       round(CAST(sd AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS price_std,
       CASE WHEN mean > 0 AND markets >= 2 THEN round(CAST(sd / mean AS DECIMAL(38,10)), 4) END::DECIMAL(10,4) AS price_cv,
       coalesce(mean > 0 AND markets >= 2 AND sd / mean > 0.2, false) AS dispersed
FROM a
