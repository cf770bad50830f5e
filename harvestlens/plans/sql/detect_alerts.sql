-- Quotes at least 15 % away from their series' previous-30-day mean, graded and typed.
-- Thresholds are tested on exact integer cents: n, s, q are the history's count,
-- sum and sum of squares.
WITH q AS (SELECT * FROM price_detail WHERE avg_price IS NOT NULL),
keys AS (SELECT DISTINCT product_id, region_id, trade_date FROM q),
hist AS (
  SELECT k.product_id, k.region_id, k.trade_date,
         count(d.avg_price)::HUGEINT AS n,
         sum(CAST(d.avg_price * 100 AS HUGEINT)) AS s,
         sum(CAST(d.avg_price * 100 AS HUGEINT) * CAST(d.avg_price * 100 AS HUGEINT)) AS sq,
         avg(d.avg_price) AS m, stddev_samp(d.avg_price) AS sd
  FROM keys k LEFT JOIN q d
    ON d.product_id = k.product_id AND d.region_id = k.region_id
   AND d.trade_date >= k.trade_date - 30 AND d.trade_date < k.trade_date
  GROUP BY k.product_id, k.region_id, k.trade_date),
j AS (
  SELECT q.*, h.n, h.s, h.sq, h.m, h.sd,
         h.n * CAST(q.avg_price * 100 AS HUGEINT) - h.s AS g
  FROM q JOIN hist h USING (product_id, region_id, trade_date)
  WHERE h.s > 0)
SELECT sha256(price_id) AS alert_id, product_id, product_name, region_id, region_name,
       TIMESTAMP '{now}' AS alert_time,
       CASE WHEN 100 * abs(g) >= 50 * s THEN 'level1'
            WHEN 100 * abs(g) >= 30 * s THEN 'level2' ELSE 'level3' END AS alert_level,
       CASE WHEN n >= 2 AND g > 0 AND g * g * (n - 1) > 4 * n * (n * sq - s * s) THEN 'surge'
            WHEN n >= 2 AND g < 0 AND g * g * (n - 1) > 4 * n * (n * sq - s * s) THEN 'plunge'
            ELSE 'anomaly' END AS alert_type,
       trade_date AS alert_date,
       avg_price::DECIMAL(10,2) AS current_price,
       round(CAST(m - 2 * sd AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS normal_range_min,
       round(CAST(m + 2 * sd AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS normal_range_max,
       round(CAST(100.0 * abs(g) / s AS DECIMAL(38,10)), 2)::DECIMAL(15,2) AS deviation_rate,
       NULL::DECIMAL(10,2) AS predicted_price,
       0::DECIMAL(15,2) AS prediction_error,
       0::TINYINT AS is_handled,
       NULL::TIMESTAMP AS handle_time,
       NULL::VARCHAR AS handle_result
FROM j
WHERE 100 * abs(g) >= 15 * s
