-- Deviation alerts carrying the newest stored forecast for the quote's series and date.
WITH a AS ({detect_alerts}),
fc AS (
  SELECT product_id, region_id, predict_date, predicted_price AS f
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, region_id, predict_date
                  ORDER BY prediction_time DESC, prediction_id DESC, predicted_price DESC) AS k
        FROM forecast_history) WHERE k = 1)
SELECT a.alert_id, a.product_id, a.product_name, a.region_id, a.region_name, a.alert_time,
       a.alert_level, a.alert_type, a.alert_date, a.current_price, a.normal_range_min,
       a.normal_range_max, a.deviation_rate, fc.f::DECIMAL(10,2) AS predicted_price,
       CASE WHEN fc.f > 0 THEN round(CAST(abs(a.current_price - fc.f) * 100.0 / fc.f AS DECIMAL(38,10)), 2)
            ELSE 0 END::DECIMAL(15,2) AS prediction_error,
       a.is_handled, a.handle_time, a.handle_result
FROM a LEFT JOIN fc ON fc.product_id = a.product_id AND fc.region_id = a.region_id
                   AND fc.predict_date = a.alert_date
