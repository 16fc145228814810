"""The eight governed metrics of the subscription service."""

from tallyseal.metrics.definitions import (
    Catalog,
    DerivedMetric,
    Entity,
    FactModel,
    MetricInput,
    Measure,
    RatioMetric,
    SimpleMetric,
)
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT

USAGE = FactModel(
    table=USAGE_FACT,
    time="date_day",
    grain="day",
    one_row_per="user_id",
    entities=(
        Entity("user_day", "concat(user_id, '-', date_day)", primary=True),
        Entity("user", "user_id"),
    ),
    measures=(
        Measure("active_users", "count_distinct", "user_id"),
        Measure("storage_gb", "sum_whole", "storage_bytes_day", unit=1e9),
    ),
)

REVENUE = FactModel(
    table=REVENUE_FACT,
    time="month_start",
    grain="month",
    entities=(
        Entity("subscription", "subscription_id", primary=True),
        Entity("user", "user_id"),
    ),
    measures=(
        Measure("paying_users", "count_distinct", "user_id"),
        Measure("net_revenue", "sum_money", "net_amount"),
    ),
)

SAAS_CATALOG = Catalog(
    models=(USAGE, REVENUE),
    metrics=(
        SimpleMetric("dau", "active_users", "day", "Users with any event on the day."),
        SimpleMetric(
            "wau", "active_users", "week", "Users with any event from Monday to Sunday."
        ),
        SimpleMetric(
            "mau",
            "active_users",
            "month",
            "Users with any event in the calendar month.",
        ),
        SimpleMetric(
            "storage_gb_active",
            "storage_gb",
            "month",
            "Active users' daily peak storage, in gigabytes.",
        ),
        SimpleMetric(
            "paying_users_monthly",
            "paying_users",
            "month",
            "Users who were billed, refunded or not.",
        ),
        SimpleMetric("net_mrr", "net_revenue", "month", "Charges less their refunds."),
        RatioMetric(
            "paid_conversion",
            "paying_users_monthly",
            "mau",
            "month",
            "Billed users per active user.",
        ),
        DerivedMetric(
            "net_revenue_mom",
            expr="try_divide(current_net, prior_net)",
            inputs=(
                MetricInput("net_mrr", "current_net"),
                MetricInput("net_mrr", "prior_net", months_back=1),
            ),
            description="Net revenue as a multiple of the month before.",
        ),
    ),
)


def inject_refund_bug(catalog: Catalog = SAAS_CATALOG) -> Catalog:
    """Return a copy of the catalog with a deliberate bug: revenue is summed before refunds.

    Data quality checks cannot detect this bug, so it is the standard way to verify that reconciliation works.
    """
    return catalog.override("net_revenue", expr="mrr_amount")
