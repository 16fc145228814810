WITH edges AS ${metric_inputs}
SELECT
    *,
    EXISTS (FROM metric_definitions AS d WHERE d.run_id = walk.run_id AND d.metric = upstream_metric) AS is_defined
FROM ${shortest_walks} AS walk
