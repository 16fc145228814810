-- Daily usage that lags by more than two days.
SELECT max_event_date AS period_start, lag_days - 2 AS excess
FROM cert_freshness
WHERE source_name = 'fct_usage_daily' AND NOT is_fresh
