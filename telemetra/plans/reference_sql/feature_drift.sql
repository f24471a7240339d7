WITH newest AS (
  SELECT * FROM session_rows WHERE sensor_type IN ('GRF', 'PLANTAR', 'SCANNER')
  QUALIFY row_number() OVER (PARTITION BY device_id, session_id, sensor_type, start_ts_ms
                             ORDER BY inserted_at DESC, event_id DESC) = 1
), features AS (
  UNPIVOT (SELECT sensor_type, start_ts_ms >= epoch_ms(TIMESTAMP '2026-11-09 00:00:00') AS is_new,
                  duration_ms::DOUBLE AS duration_ms, peak_payload_bytes::DOUBLE AS peak_payload_bytes,
                  mean_payload_bytes, std_payload_bytes, impulse_payload_bytes, count::DOUBLE AS count, contact_ratio,
                  loading_rate
           FROM newest
           WHERE isfinite(mean_payload_bytes) AND isfinite(std_payload_bytes) AND isfinite(impulse_payload_bytes)
             AND isfinite(contact_ratio) AND isfinite(loading_rate))
  ON duration_ms, peak_payload_bytes, mean_payload_bytes, std_payload_bytes, impulse_payload_bytes, count, contact_ratio,
     loading_rate INTO NAME feature VALUE x
), shares AS (
  SELECT sensor_type, feature,
         count(*) FILTER (WHERE NOT is_new) OVER whole AS n, count(*) FILTER (WHERE is_new) OVER whole AS m,
         count(*) FILTER (WHERE NOT is_new) OVER upto AS old_upto, count(*) FILTER (WHERE is_new) OVER upto AS new_upto
  FROM features
  WINDOW whole AS (PARTITION BY sensor_type, feature),
         upto AS (PARTITION BY sensor_type, feature ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), distances AS (
  SELECT sensor_type, feature, n, m, max(abs(old_upto / n - new_upto / m)) AS distance
  FROM shares WHERE n > 0 AND m > 0 GROUP BY ALL
)
SELECT sensor_type, feature, n AS old_sessions, m AS new_sessions, distance,
       distance > 1.358 * sqrt((n + m) / (n * m)) AS drifted
FROM distances
