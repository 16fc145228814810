WITH billed AS ${golden_net_mrr}
SELECT
    'net_revenue_mom' AS metric,
    this.grain_date,
    this.reference_value / nullif(before.reference_value, 0) AS reference_value
FROM billed AS this JOIN billed AS before ON before.grain_date = this.grain_date - INTERVAL 1 MONTH
