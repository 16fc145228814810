SELECT trunc(period_month, 'month') AS month, sum(CAST(mrr_amount AS DECIMAL(28, 2))) AS charged
FROM subscriptions
WHERE period_month IS NOT NULL
GROUP BY month
