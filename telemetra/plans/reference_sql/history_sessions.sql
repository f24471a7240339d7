-- Newest 50 stored session rows matching 'HUB-5a1f', in the inspector format.
WITH r AS (
  SELECT * FROM session_rows
  QUALIFY row_number() OVER (PARTITION BY device_id, session_id, sensor_type, start_ts_ms
                             ORDER BY inserted_at DESC, event_id DESC) = 1
), shaped AS (
  SELECT event_id AS id, 'session-features' AS topic, 'SessionFeature' AS event_type, device_id,
         inserted_at AS "timestamp",
         json_object('device_id', device_id, 'session_id', session_id, 'sensor_type', sensor_type,
                     'start_ts_ms', start_ts_ms, 'end_ts_ms', end_ts_ms, 'count', "count")::VARCHAR
           AS payload,
         'SessionFeature from store' AS summary, 'table' AS source
  FROM r
  WHERE contains(lower(event_id), 'hub-5a1f') OR contains(lower(device_id), 'hub-5a1f')
     OR contains(lower(session_id), 'hub-5a1f') OR contains(lower(sensor_type), 'hub-5a1f')
)
SELECT row_number() OVER (ORDER BY "timestamp" DESC, id) AS position, *,
       octet_length(encode(payload)) AS size_bytes,
       CASE WHEN octet_length(encode(payload)) < 1024 THEN octet_length(encode(payload)) || ' B'
            ELSE printf('%.1f KB', floor(octet_length(encode(payload)) / 1024 * 10 + 0.5) / 10) END AS size
FROM shaped
ORDER BY position
LIMIT 50
