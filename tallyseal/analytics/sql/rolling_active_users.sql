SELECT
    date_day,
    date_trunc('week', date_day)::DATE AS week_start,
    date_trunc('month', date_day)::DATE AS month_start,
    count(DISTINCT user_id) FILTER (seen = date_day) AS active_1d,
    count(DISTINCT user_id) FILTER (seen > date_day - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM ${calendar_days}
LEFT JOIN (SELECT DISTINCT user_id, event_ts::DATE AS seen FROM usage_events) ON seen BETWEEN date_day - 27 AND date_day
GROUP BY date_day
