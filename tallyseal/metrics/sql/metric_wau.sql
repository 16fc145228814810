SELECT date_trunc('week', event_ts)::DATE AS metric_time, count(DISTINCT user_id) AS wau FROM usage_events GROUP BY ALL
