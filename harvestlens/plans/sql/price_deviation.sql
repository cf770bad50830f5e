-- Every quote with its 30-day normal range, deviation and newest-forecast error.
WITH keys AS (SELECT DISTINCT product_id, region_id, trade_date FROM price_detail),
hist AS (
  SELECT k.product_id, k.region_id, k.trade_date,
         count(d.avg_price) AS n, sum(d.avg_price) AS s, avg(d.avg_price) AS m,
         stddev_samp(d.avg_price) AS sd
  FROM keys k LEFT JOIN price_detail d
    ON d.product_id = k.product_id AND d.region_id = k.region_id
   AND d.trade_date >= k.trade_date - 30 AND d.trade_date < k.trade_date
   AND d.avg_price IS NOT NULL
  GROUP BY k.product_id, k.region_id, k.trade_date),
fc AS (
  SELECT product_id, region_id, predict_date, predicted_price AS f
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, region_id, predict_date
                  ORDER BY prediction_time DESC, prediction_id DESC, predicted_price DESC) AS k
        FROM forecast_history) WHERE k = 1)
SELECT p.price_id, p.product_id, p.region_id, p.trade_date,
       p.avg_price AS current_price,
       round(CAST(h.m AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS hist_mean,
       round(CAST(h.m - 2 * h.sd AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS normal_range_min,
       round(CAST(h.m + 2 * h.sd AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS normal_range_max,
       CASE WHEN p.avg_price IS NULL THEN NULL
            WHEN h.s > 0 THEN round(CAST(abs(h.n * p.avg_price - h.s) * 100.0 / h.s AS DECIMAL(38,10)), 2)
            ELSE 0 END::DECIMAL(15,2) AS deviation_rate,
       fc.f::DECIMAL(10,2) AS predicted_price,
       CASE WHEN fc.f > 0 AND p.avg_price IS NULL THEN NULL
            WHEN fc.f > 0 THEN round(CAST(abs(p.avg_price - fc.f) * 100.0 / fc.f AS DECIMAL(38,10)), 2)
            ELSE 0 END::DECIMAL(15,2) AS prediction_error
FROM price_detail p
JOIN hist h USING (product_id, region_id, trade_date)
LEFT JOIN fc ON fc.product_id = p.product_id AND fc.region_id = p.region_id
            AND fc.predict_date = p.trade_date
