SELECT * EXCLUDE (age) FROM ${ranked_users} WHERE age = 1 AND user_id IS NOT NULL
