-- Every refund counts here, so one that matches no charge, or several, shows as a gap.
SELECT trunc(period_month, 'month') AS month, sum(CAST(refund_amount AS DECIMAL(28, 2))) AS refunded
FROM refunds
WHERE period_month IS NOT NULL
GROUP BY month
