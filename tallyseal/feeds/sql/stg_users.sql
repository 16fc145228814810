SELECT
    fields[1]::BIGINT AS user_id,
    fields[2]::DATE AS signup_date,
    fields[3] AS country,
    fields[4] AS acquisition_channel
FROM ${split_lines}
WHERE loads AND feed = 'users'
