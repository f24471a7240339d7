-- Current devices ranked newest update first, then id.
WITH c AS (
  SELECT id, location, sensors, status, updated_at FROM devices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, location DESC, sensors DESC,
                             status DESC) = 1
)
SELECT row_number() OVER (ORDER BY updated_at DESC, id) AS position, * FROM c
