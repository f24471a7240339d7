-- The newest version of each device id.
SELECT id, location, sensors, status, updated_at FROM devices
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, location DESC, sensors DESC,
                           status DESC) = 1
