WITH
    named AS (FROM metric_definitions WHERE metric IS NOT NULL),
    lineage AS ${metric_lineage}
SELECT run_id, metric, 'defined_twice' AS problem FROM named GROUP BY run_id, metric HAVING count(*) > 1
UNION
SELECT run_id, metric, 'no_inputs'
FROM named
WHERE metric_type IN ('derived', 'ratio') AND coalesce(list_count(inputs), 0) = 0
UNION
SELECT run_id, metric, 'on_cycle' FROM lineage WHERE upstream_metric = metric
UNION
SELECT run_id, metric, 'undefined_input' FROM lineage WHERE NOT is_defined
