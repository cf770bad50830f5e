-- Mean +/- 2 sample standard deviations of each series' prices dated D-30 .. D-1.
WITH keys AS (SELECT DISTINCT product_id, region_id, trade_date FROM price_detail),
hist AS (
  SELECT k.product_id, k.region_id, k.trade_date,
         count(d.avg_price) AS n, avg(d.avg_price) AS m, stddev_samp(d.avg_price) AS sd
  FROM keys k LEFT JOIN price_detail d
    ON d.product_id = k.product_id AND d.region_id = k.region_id
   AND d.trade_date >= k.trade_date - 30 AND d.trade_date < k.trade_date
   AND d.avg_price IS NOT NULL
  GROUP BY k.product_id, k.region_id, k.trade_date)
SELECT product_id, region_id, trade_date, n::BIGINT AS hist_rows,
       round(CAST(m AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS hist_mean,
       round(CAST(m - 2 * sd AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS normal_range_min,
       round(CAST(m + 2 * sd AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS normal_range_max
FROM hist
