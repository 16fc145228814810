SELECT user_id, session_start, session_end, event_rows FROM ${usage_sessions}
