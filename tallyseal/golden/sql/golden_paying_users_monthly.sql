SELECT 'paying_users_monthly' AS metric, period_month AS grain_date, count(user_id)::DOUBLE AS reference_value
FROM (SELECT DISTINCT period_month, user_id FROM subscriptions)
GROUP BY period_month
