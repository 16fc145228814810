SELECT 'users' AS table_name, 'user_id' AS column_name, user_id AS row_id, loaded_at FROM users WHERE user_id IS NULL
UNION ALL SELECT 'usage_events', 'event_id', event_id, loaded_at FROM usage_events WHERE event_id IS NULL
UNION ALL SELECT 'usage_events', 'user_id', event_id, loaded_at FROM usage_events WHERE user_id IS NULL
UNION ALL SELECT 'usage_events', 'event_ts', event_id, loaded_at FROM usage_events WHERE event_ts IS NULL
UNION ALL SELECT 'subscriptions', 'subscription_id', NULL, loaded_at FROM subscriptions WHERE subscription_id IS NULL
UNION ALL SELECT 'subscriptions', 'mrr_amount', subscription_id, loaded_at FROM subscriptions WHERE mrr_amount IS NULL
UNION ALL SELECT 'refunds', 'refund_id', refund_id, loaded_at FROM refunds WHERE refund_id IS NULL
