WITH
    inputs (table_name, row_id, loaded_at, dated, size) AS (
        SELECT 'users', user_id, loaded_at, signup_date, NULL::DOUBLE FROM users
        UNION ALL SELECT 'usage_events', event_id, loaded_at, event_ts::DATE, storage_bytes FROM usage_events
        UNION ALL SELECT 'subscriptions', subscription_id, loaded_at, period_month, mrr_amount FROM subscriptions
        UNION ALL SELECT 'refunds', refund_id, loaded_at, period_month, refund_amount FROM refunds
    ),
    broken AS (
        SELECT *, 'future_date' AS rule_name FROM inputs WHERE dated > DATE '2026-03-31'
        UNION ALL SELECT *, 'negative_value' FROM inputs WHERE size < 0
        UNION ALL SELECT *, 'too_large' FROM inputs WHERE table_name = 'usage_events' AND size > 1e10
        UNION ALL
        SELECT *, 'not_month_start' FROM inputs WHERE table_name IN ('subscriptions', 'refunds') AND day(dated) > 1
    )
SELECT table_name, rule_name, row_id, loaded_at FROM broken
