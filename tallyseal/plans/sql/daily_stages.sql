WITH
    outcomes (position, stage, items, failures) AS (
        SELECT 1, 'build', sum(row_count)::BIGINT, 0 FROM ${source_freshness}
        UNION ALL SELECT 2, 'test', count(*), count(*) FILTER (status = 'FAIL') FROM ${check_suite}
        UNION ALL SELECT 3, 'certify', count(*), count(*) FILTER (NOT certified) FROM ${certify}
        UNION ALL SELECT 4, 'pack', count(*), 0 FROM metric_registry
    ),
    ordered AS (SELECT *, sum(failures) OVER (ORDER BY position) = failures AS runs FROM outcomes)
SELECT
    stage,
    CASE WHEN NOT runs THEN 'skipped' WHEN failures > 0 THEN 'failed' ELSE 'success' END AS status,
    if(runs, items, NULL) AS item_count,
    if(runs, failures, NULL) AS failed_items
FROM ordered
