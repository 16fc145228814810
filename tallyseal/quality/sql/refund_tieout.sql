WITH matched AS (
    SELECT
        period_month,
        coalesce(refund_amount, 0)::DECIMAL(18, 2) AS amount,
        (
            SELECT count(*) FROM subscriptions AS s
            WHERE s.subscription_id = refunds.subscription_id AND s.period_month = refunds.period_month
        ) AS matches,
        subscription_id IN (SELECT subscription_id FROM subscriptions) AS is_known
    FROM refunds
)
SELECT
    period_month,
    CASE
        WHEN matches = 1 THEN 'applied'
        WHEN matches > 1 THEN 'multiplied'
        WHEN is_known THEN 'other_month'
        ELSE 'no_subscription'
    END AS outcome,
    count(*) AS refund_rows,
    sum(amount)::DOUBLE AS source_amount,
    sum(amount * matches)::DOUBLE AS fact_amount
FROM matched
GROUP BY ALL
