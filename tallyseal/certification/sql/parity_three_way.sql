WITH
    viewed (metric, kind, view_value) AS (
        SELECT 'dau', 'count', sum(dau)::DOUBLE FROM ${metric_dau}
        UNION ALL SELECT 'wau', 'count', sum(wau) FROM ${metric_wau}
        UNION ALL SELECT 'mau', 'count', sum(mau) FROM ${metric_mau}
        UNION ALL SELECT 'storage_gb_active', 'other', sum(storage_bytes_day) / 1e9 FROM ${fct_usage_daily}
        UNION ALL SELECT 'net_mrr', 'other', sum(net_amount)::DOUBLE FROM ${exact_revenue}
    ),
    against_governed AS (
        WITH pairs AS (
            SELECT metric, kind, view_value AS semantic_value, governed.semantic_value AS reference_value
            FROM viewed LEFT JOIN ${governed_totals} AS governed USING (metric)
        )
        FROM ${reconciled_pairs}
    ),
    against_golden AS (
        WITH pairs AS (
            SELECT metric, kind, view_value AS semantic_value, reference_value
            FROM viewed LEFT JOIN ${golden_totals} USING (metric)
        )
        FROM ${reconciled_pairs}
    )
SELECT
    metric,
    against_governed.reference_value AS semantic_value,
    against_golden.reference_value,
    against_golden.semantic_value AS view_value,
    against_governed.status AS view_vs_governed,
    against_golden.status AS view_vs_golden,
    view_vs_governed = 'PASS' AND view_vs_golden = 'PASS' AS all_agree
FROM against_governed JOIN against_golden USING (metric)
