SELECT * EXCLUDE (loaded_at) FROM users
