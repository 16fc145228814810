WITH pairs AS (
    SELECT
        calendar_month,
        plan_id,
        sum(mrr_amount)::DOUBLE AS semantic_value,
        sum(net_amount)::DOUBLE AS reference_value,
        (sum(refund_amount) * 100)::BIGINT AS cents,
        'revenue' AS kind
    FROM ${exact_revenue}
    WHERE month_start IS NOT NULL AND mrr_amount IS NOT NULL
    GROUP BY calendar_month, plan_id
)
SELECT
    calendar_month AS month_start,
    plan_id,
    semantic_value,
    reference_value,
    cents / 100 AS difference,
    cents / nullif(sum(cents) OVER (PARTITION BY calendar_month), 0) AS share_of_month,
    status
FROM ${reconciled_pairs}
