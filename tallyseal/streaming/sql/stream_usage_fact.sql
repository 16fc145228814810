SELECT
    user_id,
    event_ts::DATE AS date_day,
    1 AS is_active,
    max(storage_bytes) AS storage_bytes_day,
    count(*) AS event_rows
FROM usage_events
GROUP BY user_id, date_day
