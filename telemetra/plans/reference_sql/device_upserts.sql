WITH edits AS (
  SELECT regexp_replace(coalesce(id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id,
         regexp_replace(coalesce(location, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS location,
         regexp_replace(coalesce(sensors, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sensors,
         regexp_replace(coalesce(status, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS status,
         edited_at AS updated_at
  FROM device_edits
), versions AS (
  SELECT *, 0 AS edited FROM devices
  UNION ALL
  SELECT id, location, sensors, CASE WHEN status = '' THEN 'Online' ELSE status END, updated_at, 1
  FROM edits WHERE id <> '' AND location <> ''
)
SELECT id, location, sensors, status, updated_at FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, edited DESC, location DESC, sensors DESC, status DESC) = 1
