"""The usage and revenue fact tables and the intermediate models they are built from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyseal.functions.exact import money_difference, sum_money
from tallyseal.operators.skew import skewed_lookup
from tallyseal.warehouse.staging import (
    stage_refunds,
    stage_subscriptions,
    stage_usage_events,
)

# Composite join key for matching refunds to charges.
CHARGE_KEY = ("subscription_id", "period_month")


def aggregate_user_daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate events of all types to one row per user and day.

    Storage is a point-in-time measure, so the daily value is the maximum rather than the sum. Null users and dates
    are grouped like any other value and remain visible to the data quality checks.
    """
    return (
        stage_usage_events(events)
        .groupBy("user_id", "event_date")
        .agg(
            lit(1).alias("is_active"), F.max("storage_bytes").alias("storage_bytes_day")
        )
    )


def aggregate_refunds(refunds: DataFrame) -> DataFrame:
    """Sum refunds per subscription and billing month so that the join to charges cannot fan out."""
    return (
        stage_refunds(refunds)
        .groupBy(*CHARGE_KEY)
        .agg(sum_money("refund_amount").alias("refund_amount"))
    )


def apply_refunds(charges: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add ``refund_amount`` and ``net_amount`` to every charge. Unmatched refunds are dropped."""
    refund_expr = "coalesce(refund_amount, 0D)"
    return skewed_lookup(charges, aggregate_refunds(refunds), CHARGE_KEY).select(
        *charges.columns,
        expr(refund_expr).alias("refund_amount"),
        money_difference("mrr_amount", refund_expr).alias("net_amount"),
    )


def build_subscription_months(
    subscriptions: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return staged charges net of refunds. Duplicate charges each get the full refund; net amounts may be negative."""
    return apply_refunds(stage_subscriptions(subscriptions), refunds)


def usage_fact(events: DataFrame) -> DataFrame:
    """Build ``fct_usage_daily``, with one row per user and active day."""
    return aggregate_user_daily_activity(events).withColumnRenamed(
        "event_date", "date_day"
    )


def build_revenue_fact(subscriptions: DataFrame, refunds: DataFrame) -> DataFrame:
    """Build ``fct_subscription_revenue``, with one row per monthly charge, net of refunds."""
    return build_subscription_months(subscriptions, refunds).withColumnRenamed(
        "period_month", "month_start"
    )


def build_gross_revenue_fact(subscriptions: DataFrame) -> DataFrame:
    """Build the revenue fact without ``refund_amount`` and ``net_amount``, for jobs that only need counts."""
    return stage_subscriptions(subscriptions).withColumnRenamed(
        "period_month", "month_start"
    )
