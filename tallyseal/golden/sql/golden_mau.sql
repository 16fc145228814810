WITH usage_events AS (FROM usage_events WHERE event_ts::DATE IN ${calendar_days})
SELECT 'mau' AS metric, metric_time AS grain_date, mau::DOUBLE AS reference_value FROM ${metric_mau}
