-- Moving-average trend labels per quote, tested on exact frame sums.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, region_id
                               ORDER BY trade_date, price_id, crawl_time, avg_price NULLS LAST) AS rn
  FROM price_detail),
f AS (
  SELECT a.product_id, a.region_id, a.trade_date, a.avg_price AS p, a.rn,
         sum(b.avg_price) FILTER (WHERE b.rn > a.rn - 7) AS s7,
         count(b.avg_price) FILTER (WHERE b.rn > a.rn - 7) AS c7,
         sum(b.avg_price) AS s30, count(b.avg_price) AS c30
  FROM r a JOIN r b
    ON a.product_id = b.product_id AND a.region_id = b.region_id
   AND b.rn BETWEEN a.rn - 29 AND a.rn AND b.trade_date >= a.trade_date - 30
  GROUP BY a.product_id, a.region_id, a.trade_date, a.avg_price, a.rn)
SELECT product_id, region_id, trade_date AS analysis_date,
       round(CAST(s7 / c7 AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS ma_7day,
       round(CAST(s30 / c30 AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS ma_30day,
       p::DECIMAL(10,2) AS current_price,
       CASE WHEN c30 > 0 AND 10 * c30 * p > 11 * s30 THEN 'high'
            WHEN c30 > 0 AND 10 * c30 * p < 9 * s30 THEN 'low' ELSE 'mid' END AS price_position,
       CASE WHEN c7 > 0 AND c30 > 0 AND s7 * c30 > s30 * c7 THEN 'up'
            WHEN c7 > 0 AND c30 > 0 AND s7 * c30 < s30 * c7 THEN 'down' ELSE 'sideways' END AS trend_direction,
       CASE WHEN c30 > 0 AND s30 > 0 AND c7 > 0 THEN round(CAST(abs(s7 * c30 - s30 * c7) * 100.0 / (c7 * s30) AS DECIMAL(38,10)), 2)
            WHEN c30 > 0 AND s30 > 0 THEN NULL ELSE 0 END::DECIMAL(15,2) AS trend_strength
FROM f
