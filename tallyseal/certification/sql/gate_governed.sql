WITH
    registered AS (SELECT run_id, metric FROM metric_readings WHERE metric IS NOT NULL),
    defined AS (SELECT run_id, metric FROM metric_definitions WHERE metric IS NOT NULL),
    undefined AS (
        SELECT run_id, string_agg(metric, ',' ORDER BY metric) AS names
        FROM (FROM registered EXCEPT FROM defined)
        GROUP BY ALL
    ),
    unregistered AS (
        SELECT run_id, string_agg(metric, ',' ORDER BY metric) AS names
        FROM (FROM defined EXCEPT FROM registered)
        GROUP BY ALL
    )
SELECT
    run_id,
    if(undefined.names IS NULL AND unregistered.names IS NULL, 'PASS', 'FAIL') AS status,
    coalesce(undefined.names, '') AS undefined_metrics,
    coalesce(unregistered.names, '') AS unregistered_metrics
FROM cert_runs LEFT JOIN undefined USING (run_id) LEFT JOIN unregistered USING (run_id)
