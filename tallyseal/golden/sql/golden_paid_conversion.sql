SELECT *, paying_users / nullif(active_users, 0) AS reference_value
FROM (
    SELECT
        date_day AS grain_date,
        (SELECT count(DISTINCT user_id) FROM subscriptions WHERE period_month = date_day) AS paying_users,
        (
            SELECT count(DISTINCT user_id) FROM usage_events WHERE date_trunc('month', event_ts) = date_day
        ) AS active_users
    FROM ${calendar_days}
    WHERE day(date_day) = 1
)
