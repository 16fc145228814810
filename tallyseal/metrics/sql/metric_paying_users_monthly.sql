SELECT date_trunc('month', period_month)::DATE AS metric_time, count(DISTINCT user_id) AS paying_users_monthly
FROM subscriptions
GROUP BY ALL
