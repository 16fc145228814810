WITH
    gaps AS (
        SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS gap
        FROM usage_events
        WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
    ),
    numbered AS (
        SELECT *, sum(if(epoch(gap) <= 1800, 0, 1)) OVER (PARTITION BY user_id ORDER BY event_ts)::BIGINT AS session_no
        FROM gaps
    )
SELECT
    user_id,
    session_no,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    count(*) AS event_rows,
    max(storage_bytes) AS peak_bytes
FROM numbered
GROUP BY ALL
