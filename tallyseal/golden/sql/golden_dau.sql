SELECT 'dau' AS metric, metric_time AS grain_date, dau::DOUBLE AS reference_value FROM ${metric_dau}
