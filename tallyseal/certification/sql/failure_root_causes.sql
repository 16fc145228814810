WITH
    failing AS (
        SELECT DISTINCT run_id, metric
        FROM metric_readings JOIN ${gate_reconciled} USING (reading_id)
        WHERE status = 'FAIL' AND metric IS NOT NULL
    ),
    edges AS (
        SELECT edge.*
        FROM ${metric_inputs} AS edge
        SEMI JOIN failing USING (run_id, metric)
        SEMI JOIN (SELECT run_id, metric AS input FROM failing) USING (run_id, input)
    ),
    roots AS (SELECT run_id, metric AS upstream_metric FROM failing ANTI JOIN edges USING (run_id, metric)),
    nearest AS (
        FROM (FROM ${shortest_walks} UNION ALL SELECT run_id, metric, metric, 0 FROM failing)
        SEMI JOIN roots USING (run_id, upstream_metric)
        QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY distance, upstream_metric) = 1
    )
SELECT run_id, metric, upstream_metric AS root_metric, distance FROM failing LEFT JOIN nearest USING (run_id, metric)
