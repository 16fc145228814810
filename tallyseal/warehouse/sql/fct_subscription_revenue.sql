SELECT subscription_id, user_id, plan_id, month_start, COLUMNS('.*_amount')::DOUBLE FROM ${exact_revenue}
