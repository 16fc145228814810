SELECT DISTINCT event_id, user_id, event_ts, event_ts::DATE AS event_date, event_type, storage_bytes FROM usage_events
