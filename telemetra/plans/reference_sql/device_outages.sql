WITH timed AS (
  SELECT device_id, event_type, CASE WHEN sensor_timestamp_ms > 0 THEN sensor_timestamp_ms ELSE ingest_timestamp_ms END AS t
  FROM frames
), raw AS (
  SELECT device_id, t, lead(t) OVER (PARTITION BY device_id ORDER BY t) AS back_at_ms
  FROM timed WHERE event_type = 'RawFrame' AND t < epoch_ms(TIMESTAMP '2026-11-16 00:00:00')
), silent AS (
  SELECT device_id, t AS silent_from_ms, back_at_ms,
         coalesce(back_at_ms, epoch_ms(TIMESTAMP '2026-11-16 00:00:00')) - t AS silent_ms
  FROM raw
)
SELECT s.*, EXISTS (SELECT 1 FROM timed d WHERE d.device_id = s.device_id AND d.event_type = 'DeviceDisconnected'
                    AND d.t < epoch_ms(TIMESTAMP '2026-11-16 00:00:00')
                    AND d.t BETWEEN s.silent_from_ms AND s.silent_from_ms + s.silent_ms) AS announced
FROM silent s WHERE silent_ms > 86400000
