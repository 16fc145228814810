WITH facts (source_name, max_event_date, row_count) AS (
    SELECT 'fct_usage_daily', max(event_ts)::DATE, count(DISTINCT (user_id, event_ts::DATE)) FROM usage_events
    UNION ALL
    SELECT 'fct_subscription_revenue', max(period_month), count(*) FROM subscriptions
)
SELECT *, DATE '2026-03-31' - max_event_date AS lag_days, lag_days <= 2 AS is_fresh FROM facts
