-- Summing charges before refunds is the same as there being no refunds.
WITH overridden AS (WITH refunds AS (FROM refunds LIMIT 0) FROM ${metric_query})
SELECT base.metric, base.metric_time, base.metric_value AS base_value, overridden.metric_value AS override_value
FROM ${metric_query} AS base
JOIN overridden ON base.metric = overridden.metric AND base.metric_time IS NOT DISTINCT FROM overridden.metric_time
WHERE base.metric IN ('net_mrr', 'net_revenue_mom')
