-- Days on which a user was active before first signing up.
WITH first_signups AS (SELECT user_id, min(signup_date) AS signup_date FROM dim_user GROUP BY user_id)
SELECT user_id AS subject_id, date_day AS period_start, datediff(signup_date, date_day) AS excess
FROM fct_usage_daily JOIN first_signups USING (user_id)
WHERE date_day < signup_date
