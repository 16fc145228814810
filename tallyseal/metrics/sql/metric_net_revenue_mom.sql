WITH months AS ${metric_net_mrr}
SELECT
    this.metric_time,
    this.net_mrr AS current_net,
    before.net_mrr AS prior_net,
    this.net_mrr / nullif(before.net_mrr, 0) AS net_revenue_mom
FROM months AS this LEFT JOIN months AS before ON before.metric_time + INTERVAL 1 MONTH = this.metric_time
WHERE this.metric_time IS NOT NULL
