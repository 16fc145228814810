WITH activity AS (
    SELECT
        grain,
        date_trunc(grain, date_day)::DATE AS metric_time,
        count(DISTINCT user_id)::DOUBLE AS active,
        sum(storage_bytes_day) / 1e9 AS gigabytes
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ${fct_usage_daily})
    GROUP BY ALL
)
SELECT 'dau' AS metric, grain, metric_time, active AS metric_value FROM activity
UNION ALL SELECT 'wau', grain, metric_time, active FROM activity WHERE grain = 'week'
UNION ALL SELECT 'mau', grain, metric_time, active FROM activity WHERE grain = 'month'
UNION ALL SELECT 'storage_gb_active', grain, metric_time, gigabytes FROM activity
UNION ALL SELECT 'paying_users_monthly', 'month', * FROM ${metric_paying_users_monthly}
UNION ALL SELECT 'net_mrr', 'month', * FROM ${metric_net_mrr}
UNION ALL SELECT 'paid_conversion', 'month', metric_time, paid_conversion FROM ${metric_paid_conversion}
UNION ALL SELECT 'net_revenue_mom', 'month', metric_time, net_revenue_mom FROM ${metric_net_revenue_mom}
