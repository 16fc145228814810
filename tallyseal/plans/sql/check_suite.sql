WITH
    keys (table_name, column_name, repeated, nulls) AS (
        SELECT
            table_name,
            column_name,
            count(value) FILTER (copies > 1),
            coalesce(sum(copies) FILTER (value IS NULL), 0)
        FROM (
            VALUES ('users', 'user_id'), ('usage_events', 'event_id'), ('subscriptions', 'subscription_id'),
                ('refunds', 'refund_id'), ('dim_date', 'date_day'), ('dim_user', 'user_id'), ('dim_plan', 'plan_id'),
                ('cert_freshness', 'source_name')
        ) AS declared (table_name, column_name)
        LEFT JOIN (
            SELECT table_name, value, count(*) AS copies
            FROM (
                SELECT unnest(['users', 'dim_user']) AS table_name, user_id::VARCHAR AS value FROM users
                UNION ALL SELECT 'usage_events', event_id::VARCHAR FROM usage_events
                UNION ALL SELECT 'subscriptions', subscription_id::VARCHAR FROM subscriptions
                UNION ALL SELECT 'refunds', refund_id::VARCHAR FROM refunds
                UNION ALL SELECT 'dim_date', date_day::VARCHAR FROM ${calendar_days}
                UNION ALL SELECT 'dim_plan', plan_id FROM ${plans_on_sale}
                UNION ALL SELECT 'cert_freshness', source_name FROM ${source_freshness}
            )
            GROUP BY ALL
        ) USING (table_name)
        GROUP BY table_name, column_name
    ),
    usage AS ${fct_usage_daily},
    golden AS ${golden_values},
    nulls (table_name, column_name, failures) AS (
        SELECT table_name, column_name, nulls FROM keys
        UNION ALL SELECT 'usage_events', 'user_id', count(*) FROM usage_events WHERE user_id IS NULL
        UNION ALL SELECT 'int_user_daily_activity', 'user_id', count(*) FROM usage WHERE user_id IS NULL
        UNION ALL SELECT 'fct_usage_daily', 'user_id', count(*) FROM usage WHERE user_id IS NULL
        UNION ALL SELECT 'fct_usage_daily', 'date_day', count(*) FROM usage WHERE date_day IS NULL
        UNION ALL SELECT 'int_subscription_months', 'net_amount', count(*) FROM subscriptions WHERE mrr_amount IS NULL
        UNION ALL SELECT 'fct_subscription_revenue', 'net_amount', count(*) FROM subscriptions WHERE mrr_amount IS NULL
        UNION ALL SELECT 'ref_metric_values', 'metric', count(*) FROM golden WHERE metric IS NULL
        UNION ALL SELECT 'ref_metric_values', 'reference_value', count(*) FROM golden WHERE reference_value IS NULL
    ),
    orphans AS (
        SELECT table_name, column_name, coalesce(sum(row_count), 0) AS failures
        FROM (
            VALUES ('usage_events', 'user_id'), ('fct_usage_daily', 'user_id'), ('fct_usage_daily', 'date_day'),
                ('fct_subscription_revenue', 'plan_id')
        ) AS declared (table_name, column_name)
        LEFT JOIN ${check_relationships} USING (table_name, column_name)
        GROUP BY ALL
    ),
    checks AS (
        SELECT *, 'not_null' AS check_name FROM nulls
        UNION ALL SELECT table_name, column_name, repeated, 'unique' FROM keys
        UNION ALL SELECT *, 'relationships' FROM orphans
        UNION ALL
        SELECT 'cert_freshness', 'is_fresh', count(*) FILTER (lag_days > 2), 'predicate'
        FROM ${source_freshness}
        WHERE source_name = 'fct_usage_daily'
    )
SELECT table_name, column_name, check_name, failures::BIGINT AS failures, if(failures = 0, 'PASS', 'FAIL') AS status
FROM checks
