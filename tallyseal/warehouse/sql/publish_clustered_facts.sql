SELECT
    'fct_usage_daily' AS fact_name,
    date_day AS period_start,
    count(*) AS row_count,
    count(DISTINCT user_id) AS user_count,
    sum(storage_bytes_day)::DOUBLE AS total
FROM ${fct_usage_daily}
GROUP BY date_day
UNION ALL
SELECT 'fct_subscription_revenue', month_start, count(*), count(DISTINCT user_id), sum(net_amount)::DOUBLE
FROM ${exact_revenue}
GROUP BY month_start
