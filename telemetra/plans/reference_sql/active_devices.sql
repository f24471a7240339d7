-- Devices whose current status, lower-cased, is exactly 'online'.
WITH c AS (
  SELECT id, status FROM devices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, location DESC, sensors DESC,
                             status DESC) = 1
)
SELECT count(*) FILTER (WHERE lower(status) = 'online') AS active_devices FROM c
