-- The three gates for each registered metric, given a relation "governed_side" of totals.
WITH pairs AS (
    SELECT metric_registry.*, semantic_value, reference_value, lag_days
    FROM metric_registry
    LEFT JOIN governed_side USING (metric)
    LEFT JOIN ${golden_totals} USING (metric)
    JOIN ${source_freshness} ON source_name = if(grain = 'day', 'fct_usage_daily', 'fct_subscription_revenue')
)
SELECT *, [governed, fresh, reconciled] = ['PASS', 'PASS', 'PASS'] AS certified
FROM (
    SELECT
        * RENAME (status AS reconciled),
        if(
            (SELECT list(metric ORDER BY metric) FROM metric_registry)
                = (SELECT list(metric ORDER BY metric) FROM governed_side),
            'PASS',
            'FAIL'
        ) AS governed,
        if(lag_days <= if(grain = 'day', 2, 31), 'PASS', 'FAIL') AS fresh
    FROM ${reconciled_pairs}
)
