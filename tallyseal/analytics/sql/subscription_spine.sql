WITH
    billed AS (FROM ${exact_revenue} WHERE user_id IS NOT NULL AND calendar_month IS NOT NULL),
    lives AS (
        SELECT
            user_id,
            unnest(generate_series(min(calendar_month), max(calendar_month), INTERVAL 1 MONTH))::DATE AS month
        FROM billed
        GROUP BY user_id
    ),
    months AS (
        SELECT
            lives.user_id,
            month AS month_start,
            count(calendar_month) AS charge_rows,
            coalesce(sum(net_amount), 0)::DOUBLE AS net_amount,
            lag(charge_rows, 1, 0) OVER (PARTITION BY lives.user_id ORDER BY month) AS rows_before
        FROM lives LEFT JOIN billed ON lives.user_id = billed.user_id AND month = calendar_month
        GROUP BY lives.user_id, month
    )
SELECT
    * EXCLUDE (rows_before),
    (row_number() OVER life - 1)::INT AS tenure_month,
    if(charge_rows > 0, count(*) FILTER (charge_rows > 0 AND rows_before = 0) OVER life, NULL)::INT AS spell_no
FROM months
WINDOW life AS (PARTITION BY user_id ORDER BY month_start)
