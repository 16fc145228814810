WITH replayed (as_of, source_name, max_event_date, row_count) AS (
    SELECT
        date_day,
        'fct_usage_daily',
        max(event_ts)::DATE,
        count(DISTINCT (user_id, event_ts::DATE)) FILTER (loaded_at IS NOT NULL)
    FROM ${calendar_days} LEFT JOIN usage_events ON loaded_at::DATE <= date_day
    GROUP BY date_day
    UNION ALL
    SELECT date_day, 'fct_subscription_revenue', max(period_month), count(loaded_at)
    FROM ${calendar_days} LEFT JOIN subscriptions ON loaded_at::DATE <= date_day
    GROUP BY date_day
)
SELECT
    *,
    as_of - max_event_date AS lag_days,
    if(lag_days <= if(source_name = 'fct_usage_daily', 2, 31), 'PASS', 'FAIL') AS status
FROM replayed
