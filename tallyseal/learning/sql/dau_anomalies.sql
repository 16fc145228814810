WITH
    members AS (FROM ${upsert_dim_user} WHERE country IS NOT NULL),
    counts AS (
        SELECT country, event_ts::DATE AS date_day, count(DISTINCT user_id) AS active
        FROM usage_events JOIN members USING (user_id)
        GROUP BY ALL
    ),
    series AS (
        SELECT country, date_day, coalesce(active, 0) AS dau, dayofyear(date_day) AS x, month(date_day) < 3 AS trains
        FROM (
            SELECT country, unnest((SELECT list(date_day) FROM ${calendar_days})) AS date_day
            FROM (SELECT DISTINCT country FROM members)
        )
        LEFT JOIN counts USING (country, date_day)
    ),
    centred AS (
        SELECT *, x - avg(x) FILTER (trains) OVER weekday AS dx, avg(dau) FILTER (trains) OVER weekday AS level
        FROM series
        WINDOW weekday AS (PARTITION BY country, dayofweek(date_day))
    ),
    fitted AS (
        SELECT *, level + dx * regr_slope(dau - level, dx) FILTER (trains) OVER (PARTITION BY country) AS fit
        FROM centred
    ),
    scored AS (SELECT *, sqrt(avg((dau - fit) ** 2) FILTER (trains) OVER (PARTITION BY country)) AS spread FROM fitted)
SELECT
    country,
    date_day,
    dau,
    round(fit, 4) + 0 AS expected,
    round(spread, 4) AS sigma,
    abs(dau - fit) > 3 * spread + 0.5 AS is_anomaly
FROM scored
WHERE NOT trains
