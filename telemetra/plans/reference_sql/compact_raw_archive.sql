-- Newest stored version of each raw event id.
SELECT event_id, schema_version, event_type, device_id, sensor_type, session_id,
       sensor_timestamp_ms, ingest_timestamp_ms, payload_encoding, payload_content_type, source,
       payload, ts
FROM raw_archive
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts DESC,
  schema_version DESC NULLS LAST, event_type DESC NULLS LAST, device_id DESC NULLS LAST,
  sensor_type DESC NULLS LAST, session_id DESC NULLS LAST, payload_encoding DESC NULLS LAST,
  payload_content_type DESC NULLS LAST, source DESC NULLS LAST, payload DESC NULLS LAST) = 1
