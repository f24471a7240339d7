-- Newest 50 stored env windows matching 'HUB-5a1f', in the inspector format.
WITH r AS (
  SELECT * FROM env_windows
  QUALIFY row_number() OVER (PARTITION BY device_id, sensor_type, window_start_ms, window_size_ms
                             ORDER BY inserted_at DESC, "count" DESC) = 1
), shaped AS (
  SELECT sha256(to_json([device_id, sensor_type, window_start_ms::VARCHAR, window_size_ms::VARCHAR])::VARCHAR)
           AS id,
         'env-features' AS topic, 'EnvFeature' AS event_type, device_id,
         inserted_at AS "timestamp",
         json_object('device_id', device_id, 'sensor_type', sensor_type,
                     'window_start_ms', window_start_ms, 'window_end_ms', window_end_ms,
                     'count', "count", 'mean_value', mean_value)::VARCHAR AS payload,
         'EnvFeature from store' AS summary, 'table' AS source
  FROM r
  WHERE contains(lower(device_id), 'hub-5a1f') OR contains(lower(sensor_type), 'hub-5a1f')
)
SELECT row_number() OVER (ORDER BY "timestamp" DESC, id) AS position, *,
       octet_length(encode(payload)) AS size_bytes,
       CASE WHEN octet_length(encode(payload)) < 1024 THEN octet_length(encode(payload)) || ' B'
            ELSE printf('%.1f KB', floor(octet_length(encode(payload)) / 1024 * 10 + 0.5) / 10) END AS size
FROM shaped
ORDER BY position
LIMIT 50
