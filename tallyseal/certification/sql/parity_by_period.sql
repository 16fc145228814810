WITH
    governed AS (FROM ${metric_query} WHERE metric NOT IN ('dau', 'storage_gb_active') OR grain = 'day'),
    joined AS (
        SELECT
            coalesce(governed.metric, golden.metric) AS metric,
            coalesce(metric_time, grain_date) AS period_start,
            metric_value AS semantic_value,
            reference_value
        FROM governed
        FULL JOIN ${golden_values} AS golden
            ON governed.metric = golden.metric AND metric_time IS NOT DISTINCT FROM grain_date
    ),
    pairs AS (
        SELECT *, if(metric IN ('dau', 'wau', 'mau', 'paying_users_monthly'), 'count', 'other') AS kind FROM joined
    )
SELECT * EXCLUDE (kind, variance_pct) FROM ${reconciled_pairs}
