SELECT subscription_id, period_month, sum(refund_amount::DECIMAL(18, 2))::DOUBLE AS refund_amount
FROM refunds
GROUP BY ALL
