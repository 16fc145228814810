SELECT event_ts::DATE AS metric_time, count(DISTINCT user_id) AS dau FROM usage_events GROUP BY ALL
