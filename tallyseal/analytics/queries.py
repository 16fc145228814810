"""Predefined product and revenue queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyseal.analytics import engagement, estimates, revenue
from tallyseal.functions.periods import period_start
from tallyseal.operators.sessions import (
    SESSION_GAP_SECONDS,
    build_event_spans,
    merge_spans,
)
from tallyseal.settings import DEFAULT_PERIOD, ReportingPeriod
from tallyseal.sources.schemas import REVENUE_FACT
from tallyseal.sources.scratch import new_scratch_path
from tallyseal.sources.tables import TableFolder
from tallyseal.warehouse.dimensions import get_latest_users
from tallyseal.warehouse.models import create_models


def usage_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity longer than ``gap_seconds`` (30 minutes by default)."""
    return merge_spans(
        build_event_spans(TableFolder(spark, data_dir)["usage_events"], gap_seconds),
        gap_seconds,
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return exact 1-, 7- and 28-day active users per calendar day, plus stickiness (1-day / 28-day)."""
    actives = engagement.rolling_actives(
        TableFolder(spark, data_dir)["usage_events"], period, windows=(1, 7, 28)
    )
    period_cols = (
        period_start("date_day", grain).alias(f"{grain}_start")
        for grain in ("week", "month")
    )
    with_periods = actives.select(
        "date_day", *period_cols, "active_1d", "active_7d", "active_28d"
    )
    return with_periods.selectExpr(
        "*", "try_divide(active_1d, active_28d) AS stickiness"
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the share of each weekly signup cohort that is active in each calendar week."""
    inputs = TableFolder(spark, data_dir)
    return engagement.weekly_cohort_retention(
        inputs["users"], inputs["usage_events"], period
    )


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel from signup to activation to paid conversion, by signup month and channel."""
    inputs = TableFolder(spark, data_dir)
    return engagement.signup_funnel(
        inputs["users"], inputs["usage_events"], inputs["subscriptions"]
    )


def top_storage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by active storage for each week."""
    return engagement.top_users_by_storage(TableFolder(spark, data_dir)["usage_events"])


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active users, paying users, revenue and conversion by each user's current country and channel."""
    models = create_models(spark, data_dir)
    return revenue.segment_report(
        models["usage_events"], models[REVENUE_FACT], get_latest_users(models["users"])
    )


def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paying users, revenue and refund rate per month and plan."""
    models = create_models(spark, data_dir)
    return revenue.plan_report(models[REVENUE_FACT], models["dim_plan"])


def subscription_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and month from their first billed month to their last, including unbilled months."""
    return revenue.billing_spine(create_models(spark, data_dir)[REVENUE_FACT])


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month net MRR bridge, with gross retention."""
    return revenue.revenue_bridge(create_models(spark, data_dir)[REVENUE_FACT])


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches, then estimate active users over longer windows from the stored sketches."""
    scratch = TableFolder(spark, new_scratch_path(spark, "sketches"))
    scratch.write(
        "user_sketches",
        estimates.daily_user_sketches(TableFolder(spark, data_dir)["usage_events"]),
    )
    return estimates.estimate_active_users(scratch["user_sketches"])


def approx_storage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 of daily storage per user for each week."""
    return estimates.weekly_storage_quantiles(
        TableFolder(spark, data_dir)["usage_events"]
    )
