WITH
    usage_events AS MATERIALIZED (FROM ${screened_usage_events} WHERE reason IS NULL),
    users AS MATERIALIZED (FROM ${screened_users} WHERE reason IS NULL),
    subscriptions AS MATERIALIZED (FROM ${screened_subscriptions} WHERE reason IS NULL),
    refunds AS MATERIALIZED (FROM ${screened_refunds} WHERE reason IS NULL)
SELECT metric, semantic_value, reference_value, certified, 1::BIGINT AS copies, bool_and(certified) OVER () AS packed
FROM ${certify}
WHERE NOT EXISTS (FROM ${check_suite} WHERE status = 'FAIL')
