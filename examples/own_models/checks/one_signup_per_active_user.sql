-- Active users who never signed up, or did so more than once.
WITH signups AS (SELECT user_id, count(*) AS signup_rows FROM fct_signups GROUP BY user_id)
SELECT user_id, coalesce(signup_rows, 0) AS signup_rows
FROM int_user_activity LEFT JOIN signups USING (user_id)
WHERE signup_rows IS DISTINCT FROM 1
