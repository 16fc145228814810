SELECT metric_time, paying_users_monthly, mau, paying_users_monthly / nullif(mau, 0) AS paid_conversion
FROM ${metric_paying_users_monthly} FULL JOIN ${metric_mau} USING (metric_time)
WHERE metric_time IS NOT NULL
