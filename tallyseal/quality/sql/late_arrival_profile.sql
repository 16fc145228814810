WITH
    delays AS (
        SELECT
            event_ts::DATE AS event_date,
            greatest(0, ceil(epoch(loaded_at - (event_date + INTERVAL 30 HOURS)) / 86400))::BIGINT AS missed
        FROM usage_events
        WHERE event_ts IS NOT NULL
    ),
    ranked AS (
        SELECT *, 100 * count(*) OVER (of_day ORDER BY missed) >= 99 * count(*) OVER of_day AS covers
        FROM delays
        WINDOW of_day AS (PARTITION BY event_date)
    )
SELECT
    event_date,
    count(*) AS row_count,
    count(*) FILTER (missed > 0) AS late_rows,
    max(missed) AS max_runs_missed,
    min(missed) FILTER (covers) AS runs_to_99_pct
FROM ranked
GROUP BY event_date
