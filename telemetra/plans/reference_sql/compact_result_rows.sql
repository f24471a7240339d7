-- Newest stored version of each inference result id.
SELECT * FROM result_rows
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY created_at DESC,
  device_id DESC NULLS LAST, session_id DESC NULLS LAST, sensor_type DESC NULLS LAST,
  model_version DESC NULLS LAST, label DESC NULLS LAST) = 1
