WITH newest AS (
  SELECT *, lower(sensor_type) AS sensor FROM result_rows
  QUALIFY row_number() OVER (PARTITION BY device_id, session_id, start_ts_ms, lower(sensor_type), model_version
                             ORDER BY created_at DESC, event_id DESC, label DESC) = 1
)
SELECT a.model_version AS model_a, b.model_version AS model_b, a.label AS label_a, b.label AS label_b,
       count(*) AS sessions, avg(b.score - a.score) AS mean_score_gap
FROM newest a JOIN newest b
  ON a.device_id = b.device_id AND a.session_id = b.session_id AND a.start_ts_ms = b.start_ts_ms AND a.sensor = b.sensor
 AND a.model_version < b.model_version
GROUP BY ALL
