"""The user, plan and date dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyseal.functions.periods import period_start
from tallyseal.operators.versions import get_latest_per_key
from tallyseal.settings import ReportingPeriod
from tallyseal.sources.schemas import SCHEMAS
from tallyseal.sources.tables import create_literal_df
from tallyseal.warehouse.staging import stage_users

# Monthly list price of each available plan.
PLAN_LIST_PRICES = {"free": 0.0, "plus": 12.0, "pro": 24.0, "team": 60.0}


def build_user_dimension(users: DataFrame) -> DataFrame:
    """Return all staged user rows. Duplicates are kept for the uniqueness check to report."""
    return stage_users(users)


def get_latest_users(users: DataFrame) -> DataFrame:
    """Return the most recently loaded record for each user."""
    return get_latest_per_key(users, "user_id")


def build_plan_dimension(spark: SparkSession) -> DataFrame:
    """Build the plan dimension, with one row per available plan."""
    plans = [
        (plan, plan.capitalize(), price, price > 0)
        for plan, price in PLAN_LIST_PRICES.items()
    ]
    return create_literal_df(spark, plans, SCHEMAS["dim_plan"])


def time_spine(spark: SparkSession, period: ReportingPeriod) -> DataFrame:
    """Return one ``date_day`` row for each day of the reporting period."""
    days = spark.range(period.day_count, numPartitions=1)
    return days.selectExpr(
        f"date_add(DATE '{period.first_day}', CAST(id AS INT)) AS date_day"
    )


def build_date_dimension(spark: SparkSession, period: ReportingPeriod) -> DataFrame:
    """Build the date dimension, with the week start (Monday) and month start of each day in the reporting period."""
    return time_spine(spark, period).select(
        "date_day",
        col("date_day").alias("day"),
        period_start("date_day", "week").alias("week_start"),
        period_start("date_day", "month").alias("month_start"),
    )
