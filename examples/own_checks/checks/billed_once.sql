-- Users who have more than one billed subscription in a calendar month.
SELECT user_id AS subject_id, trunc(month_start, 'month') AS period_start, count(DISTINCT subscription_id) - 1 AS excess
FROM fct_subscription_revenue
WHERE user_id IS NOT NULL AND month_start IS NOT NULL
GROUP BY subject_id, period_start
HAVING excess > 0
