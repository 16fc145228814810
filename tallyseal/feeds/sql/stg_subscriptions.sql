SELECT
    fields[1]::BIGINT AS subscription_id,
    fields[2]::BIGINT AS user_id,
    fields[3] AS plan_id,
    fields[4]::DATE AS period_month,
    fields[5]::DOUBLE AS mrr_amount
FROM ${split_lines}
WHERE loads AND feed = 'subscriptions'
