-- The number of days on which each user was active.
SELECT user_id, count(*) AS active_days
FROM fct_usage_daily
WHERE user_id IS NOT NULL
GROUP BY user_id
