SELECT plan_id, upper(plan_id[1]) || plan_id[2:] AS plan_name, price::DOUBLE AS list_mrr, price > 0 AS is_paid
FROM (SELECT unnest(['free', 'plus', 'pro', 'team']) AS plan_id, unnest([0, 12, 24, 60]) AS price)
