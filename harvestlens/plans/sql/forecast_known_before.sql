-- Every quote with the newest forecast made before its trade date.
WITH days AS (SELECT DISTINCT product_id, region_id, trade_date FROM price_detail),
known AS (
  SELECT d.*, prediction_time, predict_date, predicted_price,
         row_number() OVER (PARTITION BY d.product_id, d.region_id, trade_date
                            ORDER BY prediction_time DESC, predict_date DESC, prediction_id DESC, predicted_price DESC) AS place
  FROM days d JOIN forecast_history f
    ON f.product_id = d.product_id AND f.region_id = d.region_id
   AND f.prediction_time < CAST(trade_date AS TIMESTAMP) AND predict_date <= trade_date)
SELECT price_id, product_id, region_id, trade_date, avg_price AS current_price,
       prediction_time, predict_date, predicted_price, CAST(trade_date - predict_date AS INTEGER) AS stale_days,
       CASE WHEN avg_price IS NULL THEN NULL
            WHEN predicted_price > 0 THEN round(CAST(abs(avg_price - predicted_price) * 100.0 / predicted_price AS DECIMAL(38,10)), 2)
            ELSE 0 END::DECIMAL(15,2) AS prediction_error
FROM price_detail LEFT JOIN (SELECT * FROM known WHERE place = 1) USING (product_id, region_id, trade_date)
