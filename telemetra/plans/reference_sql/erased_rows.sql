WITH documents_of_rows AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS doc FROM raw_archive
), named AS (
  SELECT event_id,
         coalesce(device_id, CASE WHEN json_type(doc, '$.device_id') = 'VARCHAR' THEN doc ->> '$.device_id' END) AS device,
         coalesce(session_id, CASE WHEN json_type(doc, '$.session_id') = 'VARCHAR' THEN doc ->> '$.session_id' END) AS session
  FROM documents_of_rows
), erased AS (
  SELECT 'raw_archive' AS table_name, event_id FROM named
  WHERE device = 'hub-5a1f0e93' OR (device IS NULL AND trim(session) <> '' AND session IN (
    SELECT session_id FROM session_rows WHERE device_id = 'hub-5a1f0e93'))
  UNION ALL SELECT 'session_rows', event_id FROM session_rows WHERE device_id = 'hub-5a1f0e93'
  UNION ALL SELECT 'result_rows', event_id FROM result_rows WHERE device_id = 'hub-5a1f0e93'
  UNION ALL SELECT 'alert_rows', event_id FROM alert_rows WHERE device_id = 'hub-5a1f0e93'
  UNION ALL SELECT 'env_windows', event_id FROM env_windows WHERE device_id = 'hub-5a1f0e93'
  UNION ALL SELECT 'power_windows', event_id FROM power_windows WHERE device_id = 'hub-5a1f0e93'
)
SELECT table_name, event_id, count(*) AS "rows" FROM erased GROUP BY ALL
