WITH
    usage_events AS MATERIALIZED ${stg_usage_events},
    subscriptions AS MATERIALIZED ${stg_subscriptions},
    refunds AS MATERIALIZED ${stg_refunds},
    governed_side AS ${governed_totals}
SELECT metric, governed, fresh, reconciled, lag_days, semantic_value, reference_value, certified FROM ${judged_registry}
