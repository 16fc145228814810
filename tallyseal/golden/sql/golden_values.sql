SELECT 'paid_conversion' AS metric, grain_date, reference_value FROM ${golden_paid_conversion}
UNION ALL FROM ${golden_dau}
UNION ALL FROM ${golden_wau}
UNION ALL FROM ${golden_mau}
UNION ALL FROM ${golden_storage_gb_active}
UNION ALL FROM ${golden_paying_users_monthly}
UNION ALL FROM ${golden_net_mrr}
UNION ALL FROM ${golden_net_revenue_mom}
