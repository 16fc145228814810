WITH earlier AS (
    WITH
        usage_events AS (FROM usage_events WHERE loaded_at <= TIMESTAMP '2026-03-01 06:00:00'),
        subscriptions AS (FROM subscriptions WHERE loaded_at <= TIMESTAMP '2026-03-01 06:00:00'),
        refunds AS (FROM refunds WHERE loaded_at <= TIMESTAMP '2026-03-01 06:00:00')
    FROM ${metric_query}
)
SELECT
    metric,
    metric_time AS period_start,
    earlier.metric_value AS earlier_value,
    latest.metric_value AS current_value,
    earlier_value IS DISTINCT FROM current_value AS restated
FROM ${metric_query} AS latest LEFT JOIN earlier USING (metric, grain, metric_time)
WHERE metric_time < DATE '2026-03-01' AND (grain = 'day' OR metric IN ('mau', 'paying_users_monthly', 'net_mrr'))
