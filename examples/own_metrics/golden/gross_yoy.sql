WITH monthly AS (
    SELECT trunc(period_month, 'month') AS month, double(sum(CAST(mrr_amount AS DECIMAL(28, 2)))) AS charged
    FROM subscriptions
    GROUP BY month
)
SELECT later.month, try_divide(later.charged, earlier.charged) AS growth
FROM monthly AS later JOIN monthly AS earlier ON later.month = add_months(earlier.month, 12)
WHERE earlier.charged != 0
