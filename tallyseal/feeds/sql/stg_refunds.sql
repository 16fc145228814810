SELECT
    fields[1]::BIGINT AS refund_id,
    fields[2]::BIGINT AS subscription_id,
    fields[3]::DATE AS period_month,
    fields[4]::DOUBLE AS refund_amount
FROM ${split_lines}
WHERE loads AND feed = 'refunds'
