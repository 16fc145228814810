WITH sourced AS (
    SELECT *, grain IS NOT DISTINCT FROM 'day' AS daily, if(daily, usage_source, revenue_source) AS source
    FROM metric_readings LEFT JOIN cert_runs USING (run_id)
)
SELECT
    reading_id,
    if(daily, 'fct_usage_daily', 'fct_subscription_revenue') AS source_name,
    as_of - source.max_event_date AS lag_days,
    CASE WHEN source IS NULL THEN 'SKIP' WHEN lag_days <= if(daily, 2, 31) THEN 'PASS' ELSE 'FAIL' END AS status
FROM sourced
