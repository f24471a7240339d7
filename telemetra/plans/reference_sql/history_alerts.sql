-- Newest 50 stored alerts matching 'HUB-5a1f', in the inspector format.
WITH r AS (
  SELECT * FROM alert_rows
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY created_at DESC, label DESC) = 1
), shaped AS (
  SELECT sha256(to_json([device_id, session_id, sensor_type, model_version])::VARCHAR) AS id,
         'inference-alerts' AS topic, 'InferenceAlert' AS event_type, device_id,
         created_at AS "timestamp",
         json_object('device_id', device_id, 'session_id', session_id, 'sensor_type', sensor_type,
                     'model_version', model_version, 'label', label, 'score', score,
                     'threshold', threshold, 'start_ts_ms', start_ts_ms,
                     'end_ts_ms', end_ts_ms)::VARCHAR AS payload,
         'InferenceAlert from store' AS summary, 'table' AS source
  FROM r
  WHERE contains(lower(device_id), 'hub-5a1f') OR contains(lower(session_id), 'hub-5a1f')
     OR contains(lower(label), 'hub-5a1f') OR contains(lower(model_version), 'hub-5a1f')
)
SELECT row_number() OVER (ORDER BY "timestamp" DESC, id) AS position, *,
       octet_length(encode(payload)) AS size_bytes,
       CASE WHEN octet_length(encode(payload)) < 1024 THEN octet_length(encode(payload)) || ' B'
            ELSE printf('%.1f KB', floor(octet_length(encode(payload)) / 1024 * 10 + 0.5) / 10) END AS size
FROM shaped
ORDER BY position
LIMIT 50
