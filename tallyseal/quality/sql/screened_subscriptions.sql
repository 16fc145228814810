SELECT * EXCLUDE (age), CASE
    WHEN subscription_id IS NULL THEN 'null_id'
    WHEN age > 1 THEN 'superseded'
    WHEN plan_id IS NULL OR plan_id NOT IN ('free', 'plus', 'pro', 'team') THEN 'unknown_plan'
    WHEN period_month IS NULL OR day(period_month) > 1 THEN 'bad_date'
    WHEN mrr_amount IS NULL THEN 'null_amount'
END AS reason
FROM ${ranked_subscriptions}
