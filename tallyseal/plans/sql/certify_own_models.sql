SELECT 'raw' AS run_name, * FROM ${signup_certificates}
UNION ALL
SELECT 'screened', * FROM (
    WITH
        usage_events AS MATERIALIZED (FROM ${screened_usage_events} WHERE reason IS NULL),
        users AS MATERIALIZED (FROM ${screened_users} WHERE reason IS NULL)
    FROM ${signup_certificates}
)
