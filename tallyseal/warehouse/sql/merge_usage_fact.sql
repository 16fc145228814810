SELECT
    user_id,
    event_ts::DATE AS date_day,
    1 AS is_active,
    max(storage_bytes) AS storage_bytes_day,
    max(loaded_at) AS updated_at
FROM usage_events
GROUP BY user_id, date_day
