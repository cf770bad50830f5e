-- Alerts over all dates with the handled state of their latest action.
WITH a AS ({detect_alerts}),
act AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY handle_time DESC, action_id DESC) AS k
                       FROM alert_actions) WHERE k = 1)
SELECT a.alert_id, a.product_id, a.product_name, a.region_id, a.region_name, a.alert_time,
       a.alert_level, a.alert_type, a.alert_date, a.current_price, a.normal_range_min,
       a.normal_range_max, a.deviation_rate, a.predicted_price, a.prediction_error,
       CASE WHEN act.action IN ('handle', 'ignore') THEN 1 ELSE 0 END::TINYINT AS is_handled,
       act.handle_time AS handle_time, act.handle_result AS handle_result
FROM a LEFT JOIN act USING (alert_id)
