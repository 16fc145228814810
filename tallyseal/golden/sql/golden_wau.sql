WITH usage_events AS (FROM usage_events WHERE event_ts::DATE IN ${calendar_days})
SELECT 'wau' AS metric, metric_time AS grain_date, wau::DOUBLE AS reference_value FROM ${metric_wau}
