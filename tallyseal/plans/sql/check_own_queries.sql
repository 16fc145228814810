-- The four query checks of the example project.
WITH
    violations (check_name, subject_id, period_start, excess) AS (
        SELECT 'refunds_within_charge', subscription_id, month_start, (refund_amount - max(mrr_amount))::DOUBLE
        FROM ${exact_revenue}
        GROUP BY subscription_id, month_start, refund_amount
        HAVING refund_amount > 0 AND refund_amount > max(mrr_amount)
        UNION ALL
        SELECT 'billed_once', user_id, month, count(*) - 1
        FROM (SELECT DISTINCT user_id, date_trunc('month', period_month)::DATE AS month, subscription_id FROM subscriptions)
        WHERE COLUMNS(*) IS NOT NULL
        GROUP BY user_id, month
        HAVING count(*) > 1
        UNION ALL
        SELECT 'use_after_signup', user_id, date_day, min(signup_date) - date_day
        FROM ${fct_usage_daily} JOIN users USING (user_id)
        GROUP BY user_id, date_day
        HAVING date_day < min(signup_date)
        UNION ALL
        SELECT 'usage_fresh', NULL, max_event_date, lag_days - 2
        FROM ${source_freshness}
        WHERE source_name = 'fct_usage_daily' AND lag_days > 2
    ),
    checks (check_name) AS (VALUES ('refunds_within_charge'), ('billed_once'), ('use_after_signup'), ('usage_fresh'))
SELECT
    check_name,
    subject_id,
    period_start,
    excess,
    if(excess IS NULL, 'PASS', 'FAIL') AS status,
    count(excess) OVER (PARTITION BY check_name) AS failures
FROM checks LEFT JOIN violations USING (check_name)
