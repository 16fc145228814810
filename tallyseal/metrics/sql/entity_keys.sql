SELECT
    'fct_usage_daily' AS fact_name,
    user_id || '-' || date_day AS primary_key,
    user_id AS user_key,
    date_day AS metric_time
FROM ${fct_usage_daily}
UNION ALL
SELECT 'fct_subscription_revenue', subscription_id::VARCHAR, user_id, period_month FROM subscriptions
