-- The two example changes against the facts in use.
WITH
    expected (test_name, row_id, period_start, row_value) AS (
        SELECT 'daily_activity', user_id, date_day, storage_bytes_day::DECIMAL(38, 2) FROM ${fct_usage_daily}
        UNION ALL
        SELECT 'net_amount', subscription_id, month_start, net_amount FROM ${exact_revenue}
    ),
    actual (test_name, row_id, period_start, row_value) AS (
        SELECT 'daily_activity', user_id, event_ts::DATE, max(storage_bytes)::DECIMAL(38, 2)
        FROM usage_events
        WHERE coalesce(event_type != 'sync', true)
        GROUP BY ALL
        UNION ALL
        SELECT 'net_amount', subscription_id, period_month, mrr_amount::DECIMAL(18, 2) - (
            SELECT coalesce(sum(refund_amount::DECIMAL(18, 2)), 0)
            FROM refunds
            WHERE refunds.subscription_id = subscriptions.subscription_id
        )
        FROM subscriptions
    ),
    wanted AS (SELECT expected AS compared, count(*) AS copies FROM expected GROUP BY ALL),
    found AS (SELECT actual AS compared, count(*) AS copies FROM actual GROUP BY ALL),
    paired AS (
        SELECT
            unnest(coalesce(wanted.compared, found.compared)),
            coalesce(wanted.copies, 0) AS expected_copies,
            coalesce(found.copies, 0) AS actual_copies
        FROM wanted FULL JOIN found ON wanted.compared IS NOT DISTINCT FROM found.compared
    )
SELECT * REPLACE (row_value::DOUBLE AS row_value) FROM paired WHERE expected_copies != actual_copies
