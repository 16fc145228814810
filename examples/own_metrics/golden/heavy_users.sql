SELECT week, count(user_id) FILTER (WHERE peak_bytes >= 10000000) AS users
FROM (
    SELECT date_sub(date_day, weekday(date_day)) AS week, user_id, max(storage_bytes_day) AS peak_bytes
    FROM fct_usage_daily
    WHERE date_day IS NOT NULL
    GROUP BY week, user_id
)
GROUP BY week
