-- Stored health sessions (newest row per key) scored by min(1, 10 x population variance).
WITH s AS (
  SELECT * FROM session_rows
  QUALIFY row_number() OVER (PARTITION BY device_id, session_id, sensor_type, start_ts_ms
                             ORDER BY inserted_at DESC, event_id DESC) = 1
), v AS (
  SELECT *, [duration_ms::DOUBLE, peak_payload_bytes::DOUBLE, mean_payload_bytes,
             std_payload_bytes, impulse_payload_bytes, "count"::DOUBLE, contact_ratio,
             loading_rate] AS f
  FROM s WHERE upper(sensor_type) IN ('GRF', 'PLANTAR', 'SCANNER')
), m AS (
  SELECT *, list_sum(f) / len(f) AS mu FROM v
), sc AS (
  SELECT *, list_sum(list_transform(f, lambda x: (x - mu) * (x - mu))) / len(f) AS var FROM m
), r AS (
  SELECT *, CASE WHEN isnan(var) THEN 1.0 ELSE least(1.0, 10 * var) END AS score FROM sc
)
SELECT 'inf-' || sha256(to_json([device_id, session_id, sensor_type, 'fallback-v1'])::VARCHAR)
         AS event_id,
       device_id, session_id, sensor_type, 'fallback-v1' AS model_version,
       CASE WHEN score > 0.9 THEN 'Critical' WHEN score > 0.6 THEN 'Anomaly' ELSE 'Normal' END
         AS label,
       score, start_ts_ms, end_ts_ms
FROM r
