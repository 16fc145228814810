-- One daily run of the example project with models of its own.
WITH
    activity AS (SELECT user_id, count(*) AS days FROM ${fct_usage_daily} WHERE user_id IS NOT NULL GROUP BY ALL),
    signups AS (SELECT signup_date, coalesce(days, 0) AS days FROM users LEFT JOIN activity USING (user_id)),
    cohorts AS (
        SELECT count(*) AS members, sum(days) AS days
        FROM signups
        WHERE signup_date IS NOT NULL
        GROUP BY date_trunc('month', signup_date)
    ),
    pairs (metric, kind, semantic_value, reference_value) AS (
        SELECT 'signups', 'count', sum(members)::DOUBLE, sum(members)::DOUBLE FROM cohorts
        UNION ALL SELECT 'cohort_days', 'count', sum(days), sum(days) FROM cohorts
        UNION ALL SELECT 'days_per_signup', 'ratio', fsum(round(days / members, 10)), fsum(days / members) FROM cohorts
    ),
    judged AS (
        SELECT
            *,
            (SELECT count(*) FROM users) AS fact_rows,
            (SELECT DATE '2026-03-31' - max(signup_date) FROM users) AS lag_days,
            (
                SELECT count(*) FROM activity
                WHERE (SELECT count(*) FROM users WHERE users.user_id = activity.user_id) != 1
            ) AS violations
        FROM ${reconciled_pairs}
    ),
    gated AS (SELECT *, (status = 'PASS' AND lag_days <= 2) IS TRUE AS passed FROM judged)
SELECT
    metric,
    fact_rows,
    lag_days,
    violations,
    CASE WHEN violations > 0 THEN 'test' WHEN NOT bool_and(passed) OVER () THEN 'certify' END AS failed_stage,
    if(violations = 0, semantic_value, NULL) AS semantic_value,
    if(violations = 0, reference_value, NULL) AS reference_value,
    if(violations = 0, passed, NULL) AS certified
FROM gated
