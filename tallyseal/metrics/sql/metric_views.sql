SELECT
    'active_users' AS view_name,
    'active_users' AS measure_name,
    metric_time AS dimension_value,
    dau::DOUBLE AS measure_value
FROM ${metric_dau}
UNION ALL
SELECT 'active_users', 'storage_gb_active', * FROM ${metric_storage_gb_active}
UNION ALL
SELECT 'net_mrr', 'net_mrr', month_start, sum(net_amount)::DOUBLE FROM ${exact_revenue} GROUP BY month_start
