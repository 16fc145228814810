-- The revenue fact with its amounts as decimals, and each row's calendar month.
SELECT *, mrr_amount - refund_amount AS net_amount, date_trunc('month', month_start)::DATE AS calendar_month
FROM (
    SELECT
        subscription_id,
        user_id,
        plan_id,
        period_month AS month_start,
        mrr_amount::DECIMAL(18, 2) AS mrr_amount,
        (
            SELECT coalesce(sum(refund_amount::DECIMAL(18, 2)), 0)
            FROM refunds
            WHERE refunds.subscription_id = charge.subscription_id AND refunds.period_month = charge.period_month
        ) AS refund_amount
    FROM subscriptions AS charge
)
