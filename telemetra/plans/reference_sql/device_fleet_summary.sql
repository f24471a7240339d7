-- Registered devices with their frames, last event time and alerts.
WITH d AS (
  SELECT id, location, status FROM devices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, location DESC, sensors DESC,
                             status DESC) = 1
), f AS (
  SELECT device_id, count(*) AS frames,
         max(CASE WHEN sensor_timestamp_ms > 0 THEN sensor_timestamp_ms ELSE ingest_timestamp_ms END)
           AS last_seen_ms
  FROM frames WHERE event_type = 'RawFrame' GROUP BY 1
), a AS (SELECT device_id, count(DISTINCT event_id) AS alerts FROM alert_rows GROUP BY 1)
SELECT d.id, d.location, d.status, coalesce(f.frames, 0) AS frames, f.last_seen_ms,
       coalesce(a.alerts, 0) AS alerts
FROM d LEFT JOIN f ON f.device_id = d.id LEFT JOIN a ON a.device_id = d.id
