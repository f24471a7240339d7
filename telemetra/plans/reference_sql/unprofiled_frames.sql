-- Frames whose device has no profile.
SELECT f.* FROM frames f WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.device_id = f.device_id)
