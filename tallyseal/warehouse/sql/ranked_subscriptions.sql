-- Each delivery with its rank among those of its id; 1 is the newest.
SELECT *, row_number() OVER (
    PARTITION BY subscription_id ORDER BY loaded_at DESC, user_id DESC, plan_id DESC, period_month DESC, mrr_amount DESC
) AS age
FROM subscriptions
