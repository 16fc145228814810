"""Calendar arithmetic. Timestamps are timezone-naive, and results do not depend on the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline, lit, struct, trunc

# Ordered from finest to coarsest.
GRAINS = ("day", "week", "month")


def period_start(date_col: str, grain: str) -> Column:
    """Truncate a date or timestamp to the start date of its day, week (Monday) or calendar month."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}"
        )
    as_date = expr(f"CAST({date_col} AS DATE)")
    return as_date if grain == "day" else trunc(as_date, grain)


def explode_periods(date_col: str, grains: Iterable[str]) -> Column:
    """Explode a date into one ``(grain, metric_time)`` row per grain, to aggregate several grains in a single pass."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start(date_col, grain).alias("metric_time"),
        )
        for grain in grains
    ]
    return inline(array(*periods))


def month_number(date_col: str) -> Column:
    """Return a month index that increases by one per calendar month."""
    return expr(f"year({date_col}) * 12 + month({date_col})")


def wall_clock_seconds(timestamp_col: str) -> Column:
    """Return wall-clock seconds since 1970-01-01, unaffected by daylight saving time."""
    return expr(
        f"CAST({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS BIGINT)"
    )
