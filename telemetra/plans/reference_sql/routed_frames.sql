-- Frames of profiled devices with the device's agent type.
SELECT f.*, p.agent_type FROM frames f JOIN profiles p ON f.device_id = p.device_id
