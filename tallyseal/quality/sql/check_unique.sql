WITH deliveries (table_name, id_value, content) AS (
    SELECT 'users', user_id, json_array(signup_date, country, acquisition_channel) FROM users
    UNION ALL
    SELECT 'usage_events', event_id, json_array(user_id, event_ts, event_type, storage_bytes) FROM usage_events
    UNION ALL
    SELECT 'subscriptions', subscription_id, json_array(user_id, plan_id, period_month, mrr_amount) FROM subscriptions
    UNION ALL
    SELECT 'refunds', refund_id, json_array(subscription_id, period_month, refund_amount) FROM refunds
)
SELECT table_name, id_value, count(*) AS row_count, count(DISTINCT content) AS version_count
FROM deliveries
WHERE id_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
