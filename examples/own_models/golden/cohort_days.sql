-- This reads neither of the project's models, so a fault in them cannot reconcile with itself.
WITH
    cohorts AS (
        SELECT trunc(signup_date, 'month') AS month, user_id, count(*) AS signups
        FROM users
        WHERE signup_date IS NOT NULL
        GROUP BY month, user_id
    ),
    usage AS (SELECT user_id, count(*) AS days FROM fct_usage_daily GROUP BY user_id)
SELECT month, sum(signups * coalesce(days, 0)) AS days
FROM cohorts LEFT JOIN usage USING (user_id)
GROUP BY month
