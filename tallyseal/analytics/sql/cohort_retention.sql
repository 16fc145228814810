WITH
    signups AS (
        SELECT user_id, min(signup_date) AS signup, date_trunc('week', signup)::DATE AS cohort_week
        FROM users
        WHERE user_id IS NOT NULL
        GROUP BY user_id
    ),
    weeks AS (SELECT DISTINCT date_trunc('week', date_day)::DATE AS activity_week FROM ${calendar_days}),
    active AS (
        SELECT DISTINCT user_id, date_trunc('week', event_ts)::DATE AS activity_week, true AS was_active
        FROM usage_events JOIN signups USING (user_id)
        WHERE event_ts >= signup AND event_ts::DATE IN ${calendar_days}
    )
SELECT
    cohort_week,
    activity_week,
    ((activity_week - cohort_week) // 7)::INT AS week_no,
    count(*) AS cohort_size,
    count(was_active) AS active_users,
    active_users / cohort_size AS retention
FROM signups JOIN weeks ON activity_week >= cohort_week LEFT JOIN active USING (user_id, activity_week)
GROUP BY cohort_week, activity_week
