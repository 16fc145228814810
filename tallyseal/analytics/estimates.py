"""Sketch-based approximate metrics for dashboards. Certification always uses exact values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    spark_partition_id,
)

from tallyseal.analytics.engagement import daily_storage
from tallyseal.functions.periods import GRAINS, explode_periods, period_start

# Each HyperLogLog sketch has 2^15 registers: at most 32 KiB, with a standard error of about 0.6%.
_LOG_REGISTERS = 15
_MERGE_SALT_BUCKETS = 64

# A KLL quantile sketch of this size takes about 100 KiB and has a rank error below 0.1%.
_KLL_SIZE = 4096


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active users per ``date_day``.

    Each task produces a partial sketch per day. These are merged by salt bucket first, so no single task receives
    all of a day's partial sketches.
    """
    salt = (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")
    return (
        events.dropna(subset=["user_id", "event_ts"])
        .select("user_id", period_start("event_ts", "day").alias("date_day"), salt)
        .groupBy("date_day", "lane")
        .agg(hll_sketch_agg("user_id", _LOG_REGISTERS).alias("sketch"))
        .groupBy("date_day")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_active_users(sketches: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Estimate distinct users from sketches per day, week, month and trailing window ending on each active day."""
    period_sketches = sketches.select(
        explode_periods("date_day", GRAINS), "date_day", "sketch"
    )
    trailing_sketches = sketches.selectExpr(
        f"'trailing_{trailing_days}d'",
        f"explode(sequence(date_day, date_add(date_day, {trailing_days - 1})))",
        "date_day",
        "sketch",
    )
    return (
        period_sketches.union(trailing_sketches)
        .groupBy(
            col("grain").alias("window_kind"), col("metric_time").alias("period_date")
        )
        .agg(
            hll_union_agg("sketch").alias("sketch"),
            F.max("date_day").alias("last_active_day"),
        )
        .filter("last_active_day >= period_date")
        .select(
            "window_kind",
            "period_date",
            hll_sketch_estimate("sketch").alias("users_estimate"),
        )
    )


def weekly_storage_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate weekly percentiles of daily storage per user. Each estimate is an observed value near that rank.

    The KLL sketch stores exact integers; ``percentile_approx`` would round very large values to doubles.
    """
    quantiles_sql = ", ".join(
        f"struct({percentile} AS percentile, user_days, kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D))"
        for percentile in percentiles
    )
    return (
        daily_storage(events)
        .groupBy("week_start")
        .agg(
            count("*").alias("user_days"),
            kll_sketch_agg_bigint("storage_bytes_day", _KLL_SIZE).alias("sketch"),
        )
        .selectExpr(
            "week_start",
            f"inline(array({quantiles_sql})) AS (percentile, user_days, bytes_estimate)",
        )
    )
