WITH newest AS (
  SELECT * FROM session_rows WHERE sensor_type IN ('GRF', 'PLANTAR', 'SCANNER')
  QUALIFY row_number() OVER (PARTITION BY device_id, session_id, sensor_type, start_ts_ms
                             ORDER BY inserted_at DESC, event_id DESC) = 1
), kept AS (
  SELECT * FROM newest
  WHERE isfinite(mean_payload_bytes) AND isfinite(std_payload_bytes) AND isfinite(impulse_payload_bytes)
    AND isfinite(contact_ratio) AND isfinite(loading_rate)
), features AS (
  UNPIVOT (SELECT device_id, session_id, sensor_type, start_ts_ms, duration_ms::DOUBLE AS duration_ms,
                  peak_payload_bytes::DOUBLE AS peak_payload_bytes, mean_payload_bytes, std_payload_bytes,
                  impulse_payload_bytes, count::DOUBLE AS count, contact_ratio, loading_rate FROM kept)
  ON duration_ms, peak_payload_bytes, mean_payload_bytes, std_payload_bytes, impulse_payload_bytes, count, contact_ratio,
     loading_rate INTO NAME feature VALUE v
), moments AS (
  SELECT sensor_type, feature, avg(v) AS m, stddev_pop(v) AS s, max(abs(v)) AS largest FROM features GROUP BY ALL
), standardised AS (
  SELECT f.*, CASE WHEN s <= largest / 1e6 THEN 0 ELSE (v - m) / s END AS z,
         list_position(['duration_ms', 'peak_payload_bytes', 'mean_payload_bytes', 'std_payload_bytes',
                        'impulse_payload_bytes', 'count', 'contact_ratio', 'loading_rate'], feature) AS place
  FROM features f JOIN moments USING (sensor_type, feature)
)
SELECT device_id, session_id, sensor_type, start_ts_ms, sqrt(sum(z * z) / 8) AS outlier_score,
       first(feature ORDER BY abs(z) DESC, place) AS top_feature
FROM standardised GROUP BY ALL
