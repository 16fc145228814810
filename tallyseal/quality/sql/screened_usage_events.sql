SELECT * EXCLUDE (age), CASE
    WHEN event_id IS NULL THEN 'null_id'
    WHEN age > 1 THEN 'superseded'
    WHEN (user_id IN (SELECT user_id FROM users)) IS NOT TRUE THEN 'unknown_user'
    WHEN (event_ts::DATE IN ${calendar_days}) IS NOT TRUE THEN 'bad_date'
END AS reason
FROM ${ranked_usage_events}
