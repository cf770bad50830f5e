-- Trailing 7-row and 30-row means per quote, limited to quotes dated D-30 .. D.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, region_id
                               ORDER BY trade_date, price_id, crawl_time, avg_price NULLS LAST) AS rn
  FROM price_detail)
SELECT a.price_id, a.product_id, a.region_id, a.trade_date AS analysis_date,
       round(CAST(avg(b.avg_price) FILTER (WHERE b.rn > a.rn - 7) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS ma_7day,
       round(CAST(avg(b.avg_price) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS ma_30day,
       a.avg_price::DECIMAL(10,2) AS current_price
FROM r a JOIN r b
  ON a.product_id = b.product_id AND a.region_id = b.region_id
 AND b.rn BETWEEN a.rn - 29 AND a.rn AND b.trade_date >= a.trade_date - 30
GROUP BY a.price_id, a.product_id, a.region_id, a.trade_date, a.avg_price, a.rn
