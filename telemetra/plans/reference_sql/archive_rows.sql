-- Every raw frame as a stored raw row with a base64 payload.
SELECT event_id, schema_version, event_type, device_id, sensor_type, session_id,
       sensor_timestamp_ms, ingest_timestamp_ms, 'base64' AS payload_encoding,
       'application/json' AS payload_content_type, 'stream' AS source, base64(payload) AS payload
FROM frames WHERE event_type = 'RawFrame'
