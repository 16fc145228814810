SELECT
    fields[1]::BIGINT AS event_id,
    fields[2]::BIGINT AS user_id,
    fields[3]::TIMESTAMP AS event_ts,
    left(fields[3], 10)::DATE AS event_date,
    fields[4] AS event_type,
    fields[5]::BIGINT AS storage_bytes
FROM ${split_lines}
WHERE loads AND feed = 'usage_events'
