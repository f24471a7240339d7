-- Distinct identities per stored fact table.
SELECT 'raw_archive' AS table_name, count(DISTINCT event_id) AS "rows" FROM raw_archive
UNION ALL SELECT 'session_rows', count(DISTINCT (device_id, session_id, sensor_type, start_ts_ms)) FROM session_rows
UNION ALL SELECT 'result_rows', count(DISTINCT event_id) FROM result_rows
UNION ALL SELECT 'alert_rows', count(DISTINCT event_id) FROM alert_rows
UNION ALL SELECT 'env_windows', count(DISTINCT (device_id, sensor_type, window_start_ms, window_size_ms)) FROM env_windows
UNION ALL SELECT 'power_windows', count(DISTINCT (device_id, sensor_type, window_start_ms, window_size_ms)) FROM power_windows
