-- Stored forecasts scored against later daily means, per model and horizon.
WITH d AS ({daily_summary}),
j AS (SELECT f.*, d.avg_price AS actual, (f.predict_date - f.train_end_date)::INTEGER AS horizon
      FROM forecast_history f LEFT JOIN d
        ON d.product_id = f.product_id AND d.region_id = f.region_id
       AND d.summary_date = f.predict_date AND d.avg_price > 0)
SELECT model_name, horizon, count(*) AS forecasts, count(actual) AS matched,
       avg(abs(predicted_price - actual) * 100.0 / actual) AS mape,
       CASE WHEN count(actual) > 0 THEN
         count(*) FILTER (WHERE actual IS NOT NULL AND confidence_lower <= actual AND actual <= confidence_upper)::DOUBLE / count(actual) END AS coverage
FROM j GROUP BY ALL
