SELECT date_day AS metric_time, sum(storage_bytes_day) / 1e9 AS storage_gb_active FROM ${fct_usage_daily} GROUP BY ALL
