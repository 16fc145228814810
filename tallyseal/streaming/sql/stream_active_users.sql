SELECT * FROM (
    SELECT 'dau' AS metric, metric_time, dau AS active_users FROM ${metric_dau}
    UNION ALL SELECT 'wau', * FROM ${metric_wau}
    UNION ALL SELECT 'mau', * FROM ${metric_mau}
)
WHERE metric_time IS NOT NULL AND active_users > 0
