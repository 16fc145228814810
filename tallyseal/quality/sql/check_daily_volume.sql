WITH
    days AS (
        SELECT date_day, count(event_ts) AS row_count
        FROM ${calendar_days} LEFT JOIN usage_events ON event_ts::DATE = date_day
        GROUP BY date_day
    ),
    compared AS (
        SELECT *, if(count(*) OVER before = 7, sum(row_count) OVER before / 7, NULL) AS baseline
        FROM days
        WINDOW before AS (ORDER BY date_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    )
SELECT *, CASE
    WHEN baseline IS NULL THEN 'SKIP'
    WHEN row_count < baseline / 2 THEN 'LOW'
    WHEN row_count > baseline * 2 THEN 'HIGH'
    ELSE 'PASS'
END AS status
FROM compared
