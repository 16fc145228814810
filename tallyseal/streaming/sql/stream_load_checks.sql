SELECT
    loaded_at::DATE AS load_date,
    count(*) AS row_count,
    count(*) FILTER (event_id IS NULL OR user_id IS NULL OR event_ts IS NULL) AS null_rows,
    count(user_id) FILTER (is_known IS NULL) AS orphan_rows,
    count(*) FILTER (event_ts > loaded_at) AS future_rows,
    min(loaded_at::DATE - event_ts::DATE) FILTER (event_ts <= loaded_at) AS lag_days,
    if(null_rows + orphan_rows + future_rows = 0 AND lag_days <= 2, 'PASS', 'FAIL') AS status
FROM usage_events LEFT JOIN (SELECT DISTINCT user_id, true AS is_known FROM users) USING (user_id)
GROUP BY load_date
