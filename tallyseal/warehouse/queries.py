"""Predefined warehouse queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyseal.functions.exact import sum_money, sum_whole
from tallyseal.operators.combine import union_by_name
from tallyseal.settings import DEFAULT_PERIOD
from tallyseal.sources.loads import split_into_monthly_loads
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT
from tallyseal.sources.scratch import new_scratch_path
from tallyseal.sources.tables import TableFolder
from tallyseal.warehouse import facts
from tallyseal.warehouse.clustering import publish_clustered
from tallyseal.warehouse.freshness import FACT_DATE_COLUMNS
from tallyseal.warehouse.incremental import (
    IncrementalRevenueFact,
    IncrementalUsageFact,
    IncrementalUserDimension,
)
from tallyseal.warehouse.models import create_models


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully rebuilt user dimension, including duplicate rows."""
    return create_models(spark, data_dir)["dim_user"]


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events to one row per user and day."""
    return create_models(spark, data_dir)["int_user_daily_activity"]


def refund_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum refunds per subscription and month, including those with no matching charge."""
    return facts.aggregate_refunds(TableFolder(spark, data_dir)["refunds"])


def subscription_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every monthly charge, net of refunds."""
    return create_models(spark, data_dir)["int_subscription_months"]


def fct_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage fact: each user's active days and peak storage."""
    return create_models(spark, data_dir)[USAGE_FACT]


def fct_subscription_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue fact: each monthly charge with its refunds and net amount."""
    return create_models(spark, data_dir)[REVENUE_FACT]


def publish_clustered_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both facts partitioned by period, and return the row count, user count and total of each partition."""
    published = publish_clustered(
        spark, create_models(spark, data_dir), new_scratch_path(spark, "clustered")
    )
    totals = {
        USAGE_FACT: sum_whole("storage_bytes_day").cast("double"),
        REVENUE_FACT: sum_money("net_amount"),
    }
    return union_by_name(
        published[fact]
        .groupBy(lit(fact).alias("fact_name"), col(date_col).alias("period_start"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            totals[fact].alias("total"),
        )
        for fact, date_col in FACT_DATE_COLUMNS.items()
    )


def merge_usage_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored usage fact month by month, retry February's load, and return the fact."""
    fact = IncrementalUsageFact(spark, new_scratch_path(spark, "usage-merge"))
    january, february, march = split_into_monthly_loads(
        TableFolder(spark, data_dir)["usage_events"], DEFAULT_PERIOD
    )
    for load in (january, february, march, february):
        fact.merge(load)
    return fact.read()


def merge_revenue_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored revenue fact month by month, retry February's load, and return the fact."""
    inputs = TableFolder(spark, data_dir)
    fact = IncrementalRevenueFact(spark, new_scratch_path(spark, "revenue-merge"))
    charges, refunds = (
        split_into_monthly_loads(inputs[feed], DEFAULT_PERIOD)
        for feed in ("subscriptions", "refunds")
    )
    january, february, march = zip(charges, refunds, strict=True)
    for load in (january, february, march, february):
        fact.merge(*load)
    return fact.read()


def upsert_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored user dimension month by month, retry the oldest load, and return the dimension."""
    dimension = IncrementalUserDimension(spark, new_scratch_path(spark, "user-upsert"))
    january, february, march = split_into_monthly_loads(
        TableFolder(spark, data_dir)["users"], DEFAULT_PERIOD
    )
    for load in (january, february, march, january):
        dimension.merge(load)
    return dimension.read()
