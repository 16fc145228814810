SELECT * RENAME (month_start AS period_month) FROM ${fct_subscription_revenue}
