-- Proposed: a refund belongs to its subscription in whichever month it was booked.
WITH credits AS (
    SELECT subscription_id, double(sum(CAST(refund_amount AS DECIMAL(28, 2)))) AS refunded
    FROM stg_refunds
    GROUP BY subscription_id
)
SELECT
    subscription_id,
    user_id,
    plan_id,
    period_month AS month_start,
    mrr_amount,
    coalesce(refunded, 0) AS refund_amount,
    (rint(mrr_amount * 100) - rint(coalesce(refunded, 0) * 100)) / 100 AS net_amount
FROM stg_subscriptions LEFT JOIN credits USING (subscription_id)
