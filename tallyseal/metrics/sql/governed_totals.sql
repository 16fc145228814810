WITH defined (metric, grain) AS (
    VALUES ('dau', 'day'), ('wau', 'week'), ('mau', 'month'), ('storage_gb_active', 'month'), ('net_mrr', 'month'),
        ('paying_users_monthly', 'month'), ('paid_conversion', 'month'), ('net_revenue_mom', 'month')
)
-- Going through text rounds the double's shortest spelling rather than its binary expansion.
SELECT
    metric,
    sum(metric_value::VARCHAR::DECIMAL(38, 10))::VARCHAR::DOUBLE AS semantic_value,
    count(metric_value) AS period_count
FROM defined LEFT JOIN ${metric_query} USING (metric, grain)
GROUP BY metric
