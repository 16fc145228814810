WITH
    sound AS (WITH governed_side AS ${governed_totals} FROM ${judged_registry}),
    broken AS (
        WITH governed_side AS (WITH refunds AS (FROM refunds LIMIT 0) FROM ${governed_totals}) FROM ${judged_registry}
    )
SELECT phase, metric, semantic_value, reference_value, governed, fresh, reconciled, certified
FROM (SELECT unnest(['clean', 'restored']) AS phase, * FROM sound UNION ALL SELECT 'broken', * FROM broken)
