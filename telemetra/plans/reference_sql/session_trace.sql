-- First appearance of each stored session in the raw, feature, result and alert tables.
WITH k AS (
  SELECT DISTINCT device_id, session_id, sensor_type FROM session_rows
  WHERE device_id IS NOT NULL AND session_id IS NOT NULL AND sensor_type IS NOT NULL
), s AS (
  SELECT device_id, session_id, sensor_type, 'raw' AS stage, 0 AS o, min(ts) AS first_seen, count(*) AS "rows" FROM raw_archive GROUP BY 1, 2, 3
  UNION ALL SELECT device_id, session_id, sensor_type, 'features', 1, min(inserted_at), count(*) FROM session_rows GROUP BY 1, 2, 3
  UNION ALL SELECT device_id, session_id, sensor_type, 'result', 2, min(created_at), count(*) FROM result_rows GROUP BY 1, 2, 3
  UNION ALL SELECT device_id, session_id, sensor_type, 'alert', 3, min(created_at), count(*) FROM alert_rows GROUP BY 1, 2, 3
)
SELECT s.device_id, s.session_id, s.sensor_type, stage, first_seen, "rows",
       row_number() OVER (PARTITION BY s.device_id, s.session_id, s.sensor_type ORDER BY first_seen, o)::INTEGER AS step
FROM s JOIN k USING (device_id, session_id, sensor_type)
