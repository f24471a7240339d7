-- Current devices whose id or location contains 'lab_%' literally, ignoring case.
WITH c AS (
  SELECT id, location, sensors, status, updated_at FROM devices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, location DESC, sensors DESC,
                             status DESC) = 1
)
SELECT * FROM c WHERE contains(lower(id), 'lab_%') OR contains(lower(location), 'lab_%')
