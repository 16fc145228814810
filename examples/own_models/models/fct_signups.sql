-- Every row of the user dimension with that user's active days. Rows without an id can match nothing and skip the join.
SELECT signed_up.*, coalesce(activity.active_days, 0) AS active_days
FROM dim_user AS signed_up LEFT JOIN int_user_activity AS activity ON signed_up.user_id = activity.user_id
WHERE signed_up.user_id IS NOT NULL
UNION ALL
SELECT *, 0 FROM dim_user WHERE user_id IS NULL
