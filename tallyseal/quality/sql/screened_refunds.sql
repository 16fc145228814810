SELECT * EXCLUDE (age), CASE WHEN refund_id IS NULL THEN 'null_id' WHEN age > 1 THEN 'superseded' END AS reason
FROM ${ranked_refunds}
