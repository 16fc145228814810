WITH
    stored (table_name, dated) AS (
        SELECT 'dim_user', signup_date FROM users
        UNION ALL SELECT 'dim_plan', NULL FROM ${plans_on_sale}
        UNION ALL SELECT unnest(['dim_date', 'time_spine']), date_day FROM ${calendar_days}
        UNION ALL SELECT 'fct_usage_daily', date_day FROM ${fct_usage_daily}
        UNION ALL SELECT 'fct_subscription_revenue', period_month FROM subscriptions
        UNION ALL SELECT 'ref_metric_values', grain_date FROM ${golden_values}
        UNION ALL SELECT 'cert_freshness', max_event_date FROM ${source_freshness}
    ),
    names AS (
        SELECT table_name FROM stored UNION SELECT unnest(['dim_user', 'fct_usage_daily', 'fct_subscription_revenue'])
    )
SELECT names.table_name, count(stored.table_name) AS row_count, min(dated) AS first_date, max(dated) AS last_date
FROM names LEFT JOIN stored ON names.table_name = stored.table_name
GROUP BY ALL
