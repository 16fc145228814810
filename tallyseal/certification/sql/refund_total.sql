SELECT 'net_mrr' AS metric, sum(refund_amount)::DOUBLE AS refund_total FROM ${exact_revenue}
