SELECT
    calendar_month AS month_start,
    plan_id,
    plan_name,
    list_mrr,
    is_paid,
    count(DISTINCT user_id) AS paying_users,
    sum(mrr_amount)::DOUBLE AS gross_mrr,
    sum(refund_amount)::DOUBLE AS refund_total,
    sum(net_amount)::DOUBLE AS net_mrr,
    refund_total / nullif(gross_mrr, 0) AS refund_rate,
    net_mrr / nullif(paying_users, 0) AS net_per_payer
FROM ${exact_revenue} LEFT JOIN ${plans_on_sale} USING (plan_id)
WHERE calendar_month IS NOT NULL AND mrr_amount IS NOT NULL
GROUP BY calendar_month, plan_id, plan_name, list_mrr, is_paid
