SELECT date_trunc('month', event_ts)::DATE AS metric_time, count(DISTINCT user_id) AS mau FROM usage_events GROUP BY ALL
