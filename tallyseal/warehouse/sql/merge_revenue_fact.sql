WITH
    subscriptions AS (FROM ${ranked_subscriptions} WHERE age = 1 AND subscription_id IS NOT NULL),
    refunds AS (FROM ${ranked_refunds} WHERE age = 1 AND refund_id IS NOT NULL)
SELECT * FROM ${fct_subscription_revenue}
