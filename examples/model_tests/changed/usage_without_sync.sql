-- Proposed: a background sync is no activity.
SELECT user_id, event_date AS date_day, 1 AS is_active, max(storage_bytes) AS storage_bytes_day
FROM stg_usage_events
WHERE event_type IS DISTINCT FROM 'sync'
GROUP BY user_id, event_date
