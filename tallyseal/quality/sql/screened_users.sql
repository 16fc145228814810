SELECT * EXCLUDE (age), CASE WHEN user_id IS NULL THEN 'null_id' WHEN age > 1 THEN 'superseded' END AS reason
FROM ${ranked_users}
