-- The five metrics of the example project.
WITH
    billed AS (
        SELECT calendar_month AS month, sum(mrr_amount)::DOUBLE AS gross, sum(refund_amount)::DOUBLE AS netted
        FROM ${exact_revenue}
        WHERE month_start IS NOT NULL
        GROUP BY ALL
    ),
    credited AS (
        SELECT date_trunc('month', period_month)::DATE AS month, sum(refund_amount::DECIMAL(18, 2))::DOUBLE AS refunded
        FROM refunds
        WHERE period_month IS NOT NULL
        GROUP BY ALL
    ),
    growth AS (
        SELECT later.gross / nullif(earlier.gross, 0) AS factor
        FROM billed AS later JOIN billed AS earlier ON later.month = earlier.month + INTERVAL 12 MONTH
    ),
    weekly AS (
        SELECT count(DISTINCT user_id) FILTER (storage_bytes >= 10000000) AS heavy
        FROM usage_events
        WHERE event_ts IS NOT NULL
        GROUP BY date_trunc('week', event_ts)
    ),
    pairs (metric, kind, semantic_value, reference_value) AS (
        SELECT 'gross_mrr', 'revenue', fsum(gross), fsum(gross) FROM billed
        UNION ALL SELECT 'refunded_mrr', 'revenue', fsum(netted), (SELECT fsum(refunded) FROM credited) FROM billed
        UNION ALL
        SELECT 'refund_rate', 'ratio', fsum(round(netted / nullif(gross, 0), 10)), fsum(refunded / nullif(gross, 0))
        FROM billed LEFT JOIN credited USING (month)
        UNION ALL SELECT 'gross_yoy', 'ratio', fsum(round(factor, 10)), fsum(factor) FROM growth
        UNION ALL SELECT 'heavy_users', 'count', sum(heavy), sum(heavy) FROM weekly
    )
SELECT
    metric,
    'PASS' AS governed,
    if(lag_days <= if(metric = 'heavy_users', 2, 31), 'PASS', 'FAIL') AS fresh,
    status AS reconciled,
    lag_days,
    semantic_value,
    reference_value,
    fresh = 'PASS' AND status = 'PASS' AS certified
FROM ${reconciled_pairs}
JOIN ${source_freshness} ON source_name = if(metric = 'heavy_users', 'fct_usage_daily', 'fct_subscription_revenue')
