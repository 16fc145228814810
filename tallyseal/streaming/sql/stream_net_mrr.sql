SELECT
    calendar_month AS month_start,
    count(*) AS charge_rows,
    sum(mrr_amount)::DOUBLE AS gross_mrr,
    sum(refund_amount)::DOUBLE AS refund_total,
    sum(net_amount)::DOUBLE AS net_mrr
FROM ${exact_revenue}
WHERE calendar_month IS NOT NULL AND mrr_amount IS NOT NULL
GROUP BY calendar_month
