"""The data quality check suite for the inputs and the warehouse."""

from datetime import date

from tallyseal.quality.checks import Check, NotNull, Predicate, Relationship, Unique
from tallyseal.sources.schemas import ID_COLUMN, REVENUE_FACT, USAGE_FACT

_PRIMARY_KEYS = {
    **ID_COLUMN,
    "dim_date": "date_day",
    "dim_user": "user_id",
    "dim_plan": "plan_id",
    "cert_freshness": "source_name",
}

RELATIONSHIPS = (
    Relationship("usage_events", "user_id", parent="users"),
    Relationship(USAGE_FACT, "user_id", parent="dim_user"),
    Relationship(USAGE_FACT, "date_day", parent="dim_date"),
    Relationship(REVENUE_FACT, "plan_id", parent="dim_plan"),
)

# The checks that must all pass before anything is certified.
WAREHOUSE_CHECKS: tuple[Check, ...] = (
    *(
        check_cls(table, column)
        for table, column in _PRIMARY_KEYS.items()
        for check_cls in (Unique, NotNull)
    ),
    NotNull("usage_events", "user_id"),
    NotNull("int_user_daily_activity", "user_id"),
    NotNull("int_subscription_months", "net_amount"),
    NotNull(USAGE_FACT, "user_id"),
    NotNull(USAGE_FACT, "date_day"),
    NotNull(REVENUE_FACT, "net_amount"),
    NotNull("ref_metric_values", "metric"),
    NotNull("ref_metric_values", "reference_value"),
    *RELATIONSHIPS,
    Predicate(
        "cert_freshness",
        "is_fresh",
        violation=f"source_name = '{USAGE_FACT}' AND NOT is_fresh",
    ),
)

# Columns that must be non-null for an input row to be usable.
REQUIRED_VALUES = (
    *(NotNull(feed, column) for feed, column in ID_COLUMN.items()),
    NotNull("usage_events", "user_id"),
    NotNull("usage_events", "event_ts"),
    NotNull("subscriptions", "mrr_amount"),
)


def build_row_rules(
    as_of: date, max_storage_bytes: int = 10_000_000_000
) -> tuple[Predicate, ...]:
    """Build validity checks for non-null values, covering future dates, value ranges and month boundaries."""
    date_cols = {
        "users": "signup_date",
        "usage_events": "event_ts",
        "subscriptions": "period_month",
        "refunds": "period_month",
    }
    measure_cols = {
        "usage_events": "storage_bytes",
        "subscriptions": "mrr_amount",
        "refunds": "refund_amount",
    }
    return (
        *(
            Predicate(feed, col, f"CAST({col} AS DATE) > DATE '{as_of}'", "future_date")
            for feed, col in date_cols.items()
        ),
        *(
            Predicate(feed, col, f"{col} < 0", "negative_value")
            for feed, col in measure_cols.items()
        ),
        Predicate(
            "usage_events",
            "storage_bytes",
            f"storage_bytes > {max_storage_bytes}",
            "too_large",
        ),
        Predicate(
            "subscriptions", "period_month", "day(period_month) != 1", "not_month_start"
        ),
        Predicate(
            "refunds", "period_month", "day(period_month) != 1", "not_month_start"
        ),
    )
