"""Anomaly detection for daily time series with a linear trend and weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    expr,
    lit,
    sqrt,
    try_divide,
    weekday,
    when,
)

from tallyseal.settings import ReportingPeriod
from tallyseal.warehouse.staging import filter_events_by_date


def daily_active_users_by_segment(
    events: DataFrame, users: DataFrame, segment_col: str, period: ReportingPeriod
) -> DataFrame:
    """Compute ``dau`` per non-null ``segment_col`` value and calendar day. ``users`` must have one row per user."""
    user_days = (
        filter_events_by_date(events, period.first_day, period.last_day)
        .select("user_id", "event_date")
        .distinct()
    )
    user_segments = users.filter(f"{segment_col} IS NOT NULL").select(
        "user_id", segment_col
    )
    counts = (
        user_segments.join(user_days, "user_id", "left")
        .groupBy(segment_col, "event_date")
        .count()
    )
    # The collected map is bounded: each segment has at most one entry per calendar day.
    by_day = "map_from_entries(collect_list(nvl2(event_date, struct(event_date, count), NULL))) AS by_day"
    return (
        counts.groupBy(segment_col)
        .agg(expr(by_day))
        .selectExpr(
            "*",
            f"explode(sequence(DATE '{period.first_day}', DATE '{period.last_day}')) AS date_day",
        )
        .selectExpr(segment_col, "date_day", "coalesce(by_day[date_day], 0) AS dau")
    )


def flag_anomalies(
    daily: DataFrame,
    series_col: str,
    value_col: str,
    judged_from: date,
    sigmas: float = 3,
    tolerance: float = 0.5,
) -> DataFrame:
    """Fit each series on the days before ``judged_from`` and flag anomalies from that date onward.

    The model is least squares with one intercept per weekday and a shared slope. It has a closed form (centre day and
    value within each weekday, then regress value on day), so window functions can fit all series at once.
    ``is_anomaly`` is true when the absolute residual exceeds ``sigmas`` times the training RMSE plus ``tolerance``.
    """
    series_window = Window.partitionBy(series_col)
    weekday_window = Window.partitionBy(series_col, weekday("date_day"))
    day = datediff("date_day", lit(judged_from))
    observed = col(value_col)

    def train_mean(column: Column, window: WindowSpec) -> Column:
        return avg(when(day < 0, column)).over(window)

    offset = col("_offset")
    level = col("_level")
    expected = col("expected")
    slope = try_divide(
        train_mean(offset * (observed - level), series_window),
        train_mean(offset * offset, series_window),
    )
    return (
        daily.withColumns(
            {
                "_offset": day - train_mean(day, weekday_window),
                "_level": train_mean(observed, weekday_window),
            }
        )
        .withColumn("expected", level + coalesce(slope, lit(0)) * offset)
        .withColumn(
            "sigma", sqrt(train_mean((observed - expected) ** 2, series_window))
        )
        .filter(day >= 0)
        .withColumn(
            "is_anomaly", F.abs(observed - expected) > sigmas * col("sigma") + tolerance
        )
        .drop("_offset", "_level")
    )
