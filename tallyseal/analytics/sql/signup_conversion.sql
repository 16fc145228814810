WITH funnel AS (
    SELECT
        date_trunc('month', signup_date)::DATE AS signup_month,
        acquisition_channel,
        EXISTS (
            FROM usage_events AS e WHERE e.user_id = u.user_id AND event_ts::DATE - signup_date BETWEEN 0 AND 6
        ) AS used,
        EXISTS (
            FROM subscriptions AS s
            WHERE s.user_id = u.user_id AND mrr_amount > 0 AND date_diff('month', signup_date, period_month) IN (0, 1)
        ) AS paid
    FROM ${upsert_dim_user} AS u
    WHERE signup_date IS NOT NULL
)
SELECT
    signup_month,
    acquisition_channel,
    count(*) AS signups,
    count(*) FILTER (used) AS activated,
    count(*) FILTER (paid) AS converted,
    count(*) FILTER (used AND paid) AS activated_and_converted,
    converted / signups AS conversion_rate
FROM funnel
GROUP BY signup_month, acquisition_channel
