SELECT * RENAME (date_day AS event_date) FROM ${fct_usage_daily}
