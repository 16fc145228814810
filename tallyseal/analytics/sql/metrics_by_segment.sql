WITH facts AS (
    SELECT date_trunc('month', event_ts)::DATE AS month_start, user_id, true AS is_usage, NULL AS net_amount
    FROM usage_events
    UNION ALL
    SELECT calendar_month, user_id, false, net_amount FROM ${exact_revenue}
)
SELECT
    month_start,
    ['both', 'country', 'channel', 'total'][grouping(country, acquisition_channel) + 1] AS level,
    country,
    acquisition_channel,
    count(DISTINCT user_id) FILTER (is_usage) AS mau,
    count(DISTINCT user_id) FILTER (NOT is_usage) AS paying_users,
    coalesce(sum(net_amount), 0)::DOUBLE AS net_mrr,
    paying_users / nullif(mau, 0) AS paid_conversion
FROM facts LEFT JOIN ${upsert_dim_user} USING (user_id)
WHERE month_start IS NOT NULL
GROUP BY month_start, CUBE (country, acquisition_channel)
