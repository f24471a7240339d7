-- Raw frames per device and sensor type that the device's profile does not allow.
SELECT f.device_id, f.sensor_type, p.agent_type, count(*) AS frames
FROM frames f JOIN profiles p ON f.device_id = p.device_id
WHERE f.event_type = 'RawFrame'
  AND NOT coalesce(list_contains(list_transform(p.allowed_sensor_types, lambda a: upper(a)),
        upper(regexp_replace(f.sensor_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))), false)
GROUP BY 1, 2, 3
