-- One stored session row per natural key, the newest insert; id is the SHA-256 of the key as a JSON array.
SELECT sha256(to_json([device_id, session_id, sensor_type, start_ts_ms::VARCHAR])::VARCHAR) AS event_id,
       device_id, session_id, sensor_type, start_ts_ms, end_ts_ms, duration_ms, "count",
       mean_payload_bytes, std_payload_bytes, peak_payload_bytes, impulse_payload_bytes,
       contact_ratio, loading_rate, feature_schema_version, inserted_at
FROM session_rows
QUALIFY row_number() OVER (PARTITION BY device_id, session_id, sensor_type, start_ts_ms
                           ORDER BY inserted_at DESC, event_id DESC) = 1
