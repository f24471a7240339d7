SELECT * FROM devices WHERE id NOT IN ('hub-5a1f0e93', 'dev-not-registered')
