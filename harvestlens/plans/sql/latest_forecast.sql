-- First 7 predict dates of the newest stored run for P_C01_001 in R00101.
WITH s AS (SELECT * FROM forecast_history WHERE product_id = 'P_C01_001' AND region_id = 'R00101'),
n AS (SELECT * FROM s WHERE prediction_time = (SELECT max(prediction_time) FROM s)),
k AS (SELECT *, dense_rank() OVER (ORDER BY predict_date) AS dr FROM n)
SELECT prediction_id, predict_date, predicted_price, confidence_lower, confidence_upper, model_name
FROM k WHERE dr <= 7
