SELECT calendar_month AS metric_time, sum(net_amount)::DOUBLE AS net_mrr FROM ${exact_revenue} GROUP BY ALL
