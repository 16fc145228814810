SELECT DISTINCT * FROM (SELECT run_id, metric, unnest(inputs) AS input FROM metric_definitions)
WHERE metric IS NOT NULL AND input IS NOT NULL
