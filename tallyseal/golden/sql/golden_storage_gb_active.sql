SELECT 'storage_gb_active' AS metric, metric_time AS grain_date, storage_gb_active AS reference_value
FROM ${metric_storage_gb_active}
