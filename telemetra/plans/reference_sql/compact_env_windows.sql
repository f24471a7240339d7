-- One stored env window row per window key, the newest insert; id is the SHA-256 of the key.
SELECT sha256(to_json([device_id, sensor_type, window_start_ms::VARCHAR, window_size_ms::VARCHAR])::VARCHAR)
         AS event_id,
       device_id, sensor_type, window_start_ms, window_end_ms, window_size_ms, "count", mean_value,
       feature_schema_version, inserted_at
FROM env_windows
QUALIFY row_number() OVER (PARTITION BY device_id, sensor_type, window_start_ms, window_size_ms
                           ORDER BY inserted_at DESC, "count" DESC, mean_value DESC, event_id DESC) = 1
