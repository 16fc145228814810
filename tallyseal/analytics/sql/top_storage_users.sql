WITH weekly AS (
    SELECT date_trunc('week', date_day)::DATE AS week_start, user_id, sum(storage_bytes_day)::BIGINT AS week_bytes
    FROM ${fct_usage_daily}
    WHERE user_id IS NOT NULL AND date_day IS NOT NULL AND storage_bytes_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY week_bytes DESC, user_id))::INT AS position,
    user_id,
    week_bytes,
    week_bytes / nullif(sum(week_bytes) OVER (PARTITION BY week_start), 0) AS share
FROM weekly
QUALIFY position <= 10
