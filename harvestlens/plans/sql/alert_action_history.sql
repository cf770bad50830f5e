-- Handling actions in order per alert, with the state each leaves.
WITH a AS ({detect_alerts}),
known AS (SELECT DISTINCT alert_id FROM a)
SELECT x.alert_id, x.action_id, x.action, x.handle_time, x.handle_result,
       row_number() OVER w AS step,
       CASE x.action WHEN 'handle' THEN 1 WHEN 'ignore' THEN 1 WHEN 'reopen' THEN 0 END::TINYINT AS is_handled_after,
       lag(x.action) OVER w AS previous_action,
       (epoch_us(x.handle_time) - epoch_us(lag(x.handle_time) OVER w)) / 60000000.0 AS minutes_since_previous,
       k.alert_id IS NOT NULL AS alert_known
FROM alert_actions x LEFT JOIN known k ON k.alert_id = x.alert_id
WINDOW w AS (PARTITION BY x.alert_id ORDER BY x.handle_time, x.action_id)
