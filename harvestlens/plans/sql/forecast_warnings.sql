-- Forecasts at least 15 % away from the 30 days before their run, on exact cents.
WITH f AS (
  SELECT *, CAST(prediction_time AS DATE) AS run_date,
         row_number() OVER (PARTITION BY product_id, region_id, CAST(prediction_time AS DATE), predict_date
                            ORDER BY prediction_time DESC, prediction_id DESC, predicted_price DESC NULLS LAST) AS k
  FROM forecast_history WHERE predict_date >= CAST(prediction_time AS DATE)),
h AS (
  SELECT f.product_id, f.region_id, f.run_date, f.predict_date, f.predicted_price,
         count(*)::HUGEINT AS n, sum(CAST(d.avg_price * 100 AS HUGEINT)) AS s,
         sum(CAST(d.avg_price * 100 AS HUGEINT) * CAST(d.avg_price * 100 AS HUGEINT)) AS sq
  FROM f JOIN price_detail d
    ON d.product_id = f.product_id AND d.region_id = f.region_id AND d.avg_price IS NOT NULL
   AND d.trade_date >= f.run_date - 30 AND d.trade_date < f.run_date
  WHERE f.k = 1 GROUP BY ALL),
g AS (SELECT *, n * CAST(predicted_price * 100 AS HUGEINT) - s AS g FROM h WHERE s > 0)
SELECT product_id, region_id, run_date, predict_date, predicted_price,
       round(CAST(s / 100.0 / n AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS hist_mean,
       round(CAST(100.0 * abs(g) / s AS DECIMAL(38,10)), 2)::DECIMAL(15,2) AS deviation_rate,
       CASE WHEN 100 * abs(g) >= 50 * s THEN 'level1'
            WHEN 100 * abs(g) >= 30 * s THEN 'level2' ELSE 'level3' END AS alert_level,
       CASE WHEN n >= 2 AND g > 0 AND g * g * (n - 1) > 4 * n * (n * sq - s * s) THEN 'surge'
            WHEN n >= 2 AND g < 0 AND g * g * (n - 1) > 4 * n * (n * sq - s * s) THEN 'plunge'
            ELSE 'anomaly' END AS alert_type
FROM g WHERE 100 * abs(g) >= 15 * s
