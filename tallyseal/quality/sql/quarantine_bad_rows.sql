SELECT * FROM (
    SELECT 'users' AS table_name, user_id AS row_id, loaded_at, reason FROM ${screened_users}
    UNION ALL SELECT 'usage_events', event_id, loaded_at, reason FROM ${screened_usage_events}
    UNION ALL SELECT 'subscriptions', subscription_id, loaded_at, reason FROM ${screened_subscriptions}
    UNION ALL SELECT 'refunds', refund_id, loaded_at, reason FROM ${screened_refunds}
)
WHERE reason IS NOT NULL
