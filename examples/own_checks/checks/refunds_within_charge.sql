-- Billed months of which more was refunded than was charged.
SELECT
    subscription_id AS subject_id,
    month_start AS period_start,
    (rint(max(refund_amount) * 100) - rint(max(mrr_amount) * 100)) / 100 AS excess
FROM fct_subscription_revenue
WHERE refund_amount > 0 AND subscription_id IS NOT NULL AND month_start IS NOT NULL AND mrr_amount IS NOT NULL
GROUP BY subscription_id, month_start
HAVING excess > 0
