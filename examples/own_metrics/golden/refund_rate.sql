SELECT trunc(period_month, 'month') AS month, try_divide(double(sum(refunded)), double(sum(charged))) AS rate
FROM (
    SELECT period_month, CAST(mrr_amount AS DECIMAL(28, 2)) AS charged, NULL AS refunded FROM subscriptions
    UNION ALL
    SELECT period_month, NULL, CAST(refund_amount AS DECIMAL(28, 2)) FROM refunds
)
WHERE period_month IS NOT NULL
GROUP BY month
HAVING rate IS NOT NULL
