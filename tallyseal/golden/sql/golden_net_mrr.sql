SELECT measure_name AS metric, dimension_value AS grain_date, measure_value AS reference_value
FROM ${metric_views}
WHERE measure_name = 'net_mrr'
