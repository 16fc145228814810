WITH
    amounts AS (
        SELECT user_id, calendar_month, (greatest(sum(net_amount), 0) * 100)::BIGINT AS cents
        FROM ${exact_revenue}
        WHERE user_id IS NOT NULL AND calendar_month IS NOT NULL
        GROUP BY ALL
    ),
    grid AS (
        SELECT
            user_id,
            unnest((
                SELECT generate_series(min(calendar_month), max(calendar_month), INTERVAL 1 MONTH) FROM amounts
            ))::DATE AS calendar_month
        FROM (SELECT DISTINCT user_id FROM amounts)
    ),
    compared AS (
        SELECT
            calendar_month,
            coalesce(cents, 0) AS c,
            coalesce(lag(cents) OVER life, 0) AS p,
            coalesce(sum(cents) OVER life, 0) > c AS paid_before
        FROM grid LEFT JOIN amounts USING (user_id, calendar_month)
        WINDOW life AS (PARTITION BY user_id ORDER BY calendar_month)
    )
SELECT
    calendar_month AS month_start,
    sum(p) / 100 AS opening_mrr,
    sum(if(p = 0 AND NOT paid_before, c, 0)) / 100 AS new_mrr,
    sum(if(p = 0 AND paid_before, c, 0)) / 100 AS reactivated_mrr,
    sum(if(p > 0 AND c > p, c - p, 0)) / 100 AS expansion_mrr,
    sum(if(c > 0 AND c < p, p - c, 0)) / 100 AS contraction_mrr,
    sum(if(c = 0, p, 0)) / 100 AS churned_mrr,
    sum(c) / 100 AS closing_mrr,
    sum(least(p, c)) / nullif(sum(p), 0) AS gross_retention
FROM compared
GROUP BY calendar_month
