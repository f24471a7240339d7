-- Newest stored version of each alert id.
SELECT event_id, device_id, session_id, sensor_type, model_version, label, score, start_ts_ms,
       end_ts_ms, threshold, created_at
FROM alert_rows
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY created_at DESC,
  device_id DESC NULLS LAST, session_id DESC NULLS LAST, sensor_type DESC NULLS LAST,
  model_version DESC NULLS LAST, label DESC NULLS LAST) = 1
