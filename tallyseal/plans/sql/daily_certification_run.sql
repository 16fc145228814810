SELECT 'raw' AS run_name, * FROM ${daily_stages}
UNION ALL
SELECT 'screened', * FROM (
    WITH
        usage_events AS MATERIALIZED (FROM ${screened_usage_events} WHERE reason IS NULL),
        users AS MATERIALIZED (FROM ${screened_users} WHERE reason IS NULL),
        subscriptions AS MATERIALIZED (FROM ${screened_subscriptions} WHERE reason IS NULL),
        refunds AS MATERIALIZED (FROM ${screened_refunds} WHERE reason IS NULL)
    FROM ${daily_stages}
)
