WITH
    fact AS ${fct_usage_daily},
    orphans (table_name, column_name, missing_value) AS (
        SELECT 'usage_events', 'user_id', user_id::VARCHAR FROM usage_events ANTI JOIN users USING (user_id)
        UNION ALL
        SELECT 'fct_usage_daily', 'user_id', user_id::VARCHAR FROM fact ANTI JOIN users USING (user_id)
        UNION ALL
        SELECT 'fct_usage_daily', 'date_day', date_day::VARCHAR FROM fact ANTI JOIN ${calendar_days} USING (date_day)
        UNION ALL
        SELECT 'fct_subscription_revenue', 'plan_id', plan_id
        FROM subscriptions ANTI JOIN ${plans_on_sale} USING (plan_id)
    )
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
