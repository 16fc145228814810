-- All columns but the segment.
SELECT
    user_id,
    count(DISTINCT event_ts::DATE) AS active_days,
    count(DISTINCT event_ts::DATE) FILTER (isodow(event_ts) > 5) / active_days AS weekend_share,
    greatest(max(storage_bytes), 0) AS peak_bytes
FROM usage_events
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY user_id
