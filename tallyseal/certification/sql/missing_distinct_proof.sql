WITH
    counted (bug, semantic_value) AS (
        SELECT 'fact_rows', sum((user_id IS NOT NULL)::INT)::DOUBLE FROM ${fct_usage_daily}
        UNION ALL
        SELECT 'event_rows', sum((user_id IS NOT NULL)::INT)::DOUBLE FROM usage_events
    ),
    pairs AS (
        SELECT bug, metric, semantic_value, reference_value, NULL::DOUBLE AS refund_total
        FROM (SELECT *, unnest(['dau', 'wau', 'mau']) AS metric FROM counted) LEFT JOIN ${golden_totals} USING (metric)
    )
SELECT
    bug,
    metric,
    semantic_value,
    reference_value,
    CASE semantic_value = reference_value WHEN true THEN 'PASS' WHEN false THEN 'FAIL' ELSE 'SKIP' END AS reconciled,
    inflation,
    cause
FROM ${diagnosed_pairs}
