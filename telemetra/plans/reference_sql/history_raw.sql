-- Newest 50 stored raw rows matching 'HUB-5a1f' in id or payload, in the inspector format.
WITH r AS (
  SELECT * FROM raw_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts DESC, payload DESC) = 1
), m AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS doc
  FROM r
  WHERE contains(lower(event_id), 'hub-5a1f') OR contains(lower(payload), 'hub-5a1f')
), shaped AS (
  SELECT event_id AS id, 'rawframes' AS topic,
         CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR' AND json_extract_string(doc, '$.event_type') <> ''
              THEN json_extract_string(doc, '$.event_type') ELSE 'RawFrame' END AS event_type,
         CASE WHEN json_type(doc, '$.device_id') = 'VARCHAR' AND json_extract_string(doc, '$.device_id') <> ''
              THEN json_extract_string(doc, '$.device_id') ELSE coalesce(device_id, '') END AS device_id,
         ts AS "timestamp", octet_length(encode(payload)) AS size_bytes,
         'source=' || coalesce(source, '') AS summary, payload, 'table' AS source
  FROM m
)
SELECT row_number() OVER (ORDER BY "timestamp" DESC, id) AS position, *,
       CASE WHEN size_bytes <= 0 THEN '0 B'
            WHEN size_bytes < 1024 THEN size_bytes || ' B'
            WHEN size_bytes < 1048576 THEN printf('%.1f KB', floor(size_bytes / 1024 * 10 + 0.5) / 10)
            WHEN size_bytes < 1073741824 THEN printf('%.1f MB', floor(size_bytes / 1048576 * 10 + 0.5) / 10)
            ELSE printf('%.1f GB', floor(size_bytes / 1073741824 * 10 + 0.5) / 10) END AS size
FROM shaped
ORDER BY position
LIMIT 50
