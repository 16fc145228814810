WITH
    charges AS (FROM subscriptions WHERE period_month IS NOT NULL AND mrr_amount IS NOT NULL),
    credits AS (SELECT refunds.* FROM refunds JOIN charges USING (subscription_id, period_month)),
    entries (booked, governed, golden) AS (
        SELECT period_month, mrr_amount, mrr_amount FROM charges
        UNION ALL SELECT period_month, 0, -refund_amount FROM credits WHERE refund_amount IS NOT NULL
        UNION ALL SELECT loaded_at::DATE, -refund_amount, 0 FROM credits WHERE refund_amount IS NOT NULL
    ),
    pairs AS (
        SELECT
            date_trunc('month', booked)::DATE AS month_start,
            sum(governed::DECIMAL(18, 2))::DOUBLE AS semantic_value,
            sum(golden::DECIMAL(18, 2))::DOUBLE AS reference_value,
            sum(governed::DECIMAL(18, 2)) - sum(golden::DECIMAL(18, 2)) AS gap,
            'revenue' AS kind
        FROM entries
        GROUP BY month_start
    )
SELECT
    month_start,
    semantic_value,
    reference_value,
    gap::DOUBLE AS difference,
    (sum(gap) OVER (ORDER BY month_start))::DOUBLE AS carried,
    CASE
        WHEN status = 'PASS' THEN 'none'
        WHEN EXISTS (
            FROM pairs AS other
            WHERE abs(date_diff('month', other.month_start, this.month_start)) = 1 AND sign(other.gap) = -sign(this.gap)
        ) THEN 'period_shift'
        ELSE 'unclassified'
    END AS cause
FROM ${reconciled_pairs} AS this
