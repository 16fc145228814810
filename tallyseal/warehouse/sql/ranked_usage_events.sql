-- Each delivery with its rank among those of its id; 1 is the newest.
SELECT *, row_number() OVER (
    PARTITION BY event_id ORDER BY loaded_at DESC, user_id DESC, event_ts DESC, event_type DESC, storage_bytes DESC
) AS age
FROM usage_events
