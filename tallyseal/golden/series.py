"""Golden (reference) values for each metric and period, from hand-written queries against the star schema.

The fact tables are first aggregated into one small table with a row per date, and each metric is derived from it. The
aggregates deliberately use plain decimals, so that not even the arithmetic is shared with the governed metrics.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    struct,
    when,
)

from tallyseal.functions.exact import sum_decimals
from tallyseal.operators.combine import full_outer_join
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT
from tallyseal.sources.tables import TableProvider


class Derivation(NamedTuple):
    """A metric's required aggregates (``needs``), SQL expression (``value``) and row filter (``where``)."""

    needs: set[str]
    value: str
    where: str


DERIVATIONS = {
    "dau": Derivation({"day"}, "day_users", where="day_rows > 0"),
    "wau": Derivation({"week"}, "week_users", where="week_rows > 0"),
    "mau": Derivation({"month"}, "month_users", where="month_rows > 0"),
    "storage_gb_active": Derivation({"day"}, "day_bytes / 1e9", where="day_rows > 0"),
    "paying_users_monthly": Derivation({"payers"}, "payers", where="charges > 0"),
    "net_mrr": Derivation({"net"}, "net", where="charges > 0"),
    "net_revenue_mom": Derivation(
        {"net"}, "try_divide(net, month_before.net)", where="month_before IS NOT NULL"
    ),
    "paid_conversion": Derivation(
        {"payers", "month", "calendar"},
        "try_divide(coalesce(payers, 0), month_users)",
        where="starts_calendar_month",
    ),
}

# The date column to group usage by at each grain. Weeks and months come from dim_date, so are limited to its range.
_USAGE_DATES = {"day": "date_day", "week": "week_start", "month": "month_start"}

_USAGE_AGGREGATES = {
    "rows": "count(*)",
    "users": "count(DISTINCT user_id)",
    "bytes": "CAST(sum(CAST(storage_bytes_day AS DECIMAL(20, 0))) AS DOUBLE)",
}
_BILLING_AGGREGATES = {
    "payers": "count(DISTINCT user_id)",
    "net": "if(max(abs(net_amount)) >= 1e25, double('NaN'), double(sum(try_cast(net_amount AS DECIMAL(28, 2)))))",
}


def golden_series(
    tables: TableProvider, metrics: Collection[str] = tuple(DERIVATIONS)
) -> DataFrame:
    """Return ``metric``, ``grain_date`` and ``reference_value`` for the metrics. Reads each fact table at most once."""
    if unknown := set(metrics) - set(DERIVATIONS):
        raise ValueError(f"no golden derivation of {', '.join(sorted(unknown))}")
    derivations = {metric: DERIVATIONS[metric] for metric in metrics}
    metric_structs = ", ".join(
        f"struct('{metric}' AS metric, CAST({value} AS DOUBLE) AS reference_value, {where} AS has_row)"
        for metric, (_, value, where) in derivations.items()
    )
    return (
        _tallies(
            tables,
            {
                dependency
                for derivation in derivations.values()
                for dependency in derivation.needs
            },
        )
        .selectExpr("grain_date", f"inline(array({metric_structs}))")
        .filter("has_row")
        .select("metric", "grain_date", "reference_value")
    )


def conversion_by_month(tables: TableProvider) -> DataFrame:
    """Return the golden paid conversion rate for each calendar month, with the paying and active user counts."""
    dependencies, value, where = DERIVATIONS["paid_conversion"]
    counts = (
        "coalesce(payers, 0) AS paying_users",
        "coalesce(month_users, 0) AS active_users",
    )
    return (
        _tallies(tables, dependencies)
        .filter(where)
        .selectExpr("grain_date", *counts, f"{value} AS reference_value")
    )


def series_totals(series: DataFrame) -> DataFrame:
    """Sum each metric over its periods. Decimal arithmetic keeps the result deterministic across runs."""
    return series.groupBy("metric").agg(
        sum_decimals("reference_value", places=18).alias("reference_value"),
        expr("count(reference_value) AS period_count"),
    )


def _tallies(tables: TableProvider, dependencies: set[str]) -> DataFrame:
    """Join the required aggregates on ``grain_date``. Each fact table is aggregated before the join."""
    dfs = []
    if grains := [grain for grain in _USAGE_DATES if grain in dependencies]:
        dfs.append(_aggregate_usage(tables[USAGE_FACT], tables["dim_date"], grains))
    if measures := [name for name in _BILLING_AGGREGATES if name in dependencies]:
        dfs.append(_aggregate_billing(tables[REVENUE_FACT], measures))
    if "calendar" in dependencies:
        dfs.append(
            tables["dim_date"].selectExpr(
                "month_start AS grain_date", "true AS starts_calendar_month"
            )
        )
    # A single fact table aggregated at a single grain already has one row per date.
    return (
        dfs[0]
        if len(dfs) == 1 and len(grains) <= 1
        else full_outer_join(dfs, ["grain_date"])
    )


def _aggregate_usage(
    usage: DataFrame, dim_date: DataFrame, grains: list[str]
) -> DataFrame:
    """Aggregate active usage into ``<grain>_rows``, ``<grain>_users`` and ``<grain>_bytes`` by period start date."""
    active = usage.filter("is_active = 1")
    if len(grains) > 1:
        # One row per user per day keeps the partitions balanced, and all the distinct counts reuse this shuffle.
        active = active.repartition("user_id")
    if grains != ["day"]:
        # Safe to broadcast: dim_date has one row per day, regardless of the fact table's size.
        active = active.join(broadcast(dim_date), "date_day", "left")

    periods = [
        expr(f"struct('{grain}' AS grain, {_USAGE_DATES[grain]} AS grain_date)")
        for grain in grains
    ]
    period = explode(array(*periods)) if len(periods) > 1 else periods[0]
    by_grain = (
        f"if(grain = '{grain}', {name}, NULL) AS {grain}_{name}"
        for grain in grains
        for name in _USAGE_AGGREGATES
    )
    return (
        active.withColumn("period", period)
        .select("user_id", "storage_bytes_day", "period.*")
        .filter("grain = 'day' OR grain_date IS NOT NULL")
        .groupBy("grain", "grain_date")
        .agg(
            *(
                expr(agg_expr).alias(name)
                for name, agg_expr in _USAGE_AGGREGATES.items()
            )
        )
        .selectExpr("grain_date", *by_grain)
    )


def _aggregate_billing(revenue: DataFrame, measures: list[str]) -> DataFrame:
    """Aggregate ``charges`` and the given measures by billing date. A mid-month date forms its own period."""
    billing = revenue.groupBy(col("month_start").alias("grain_date")).agg(
        count("*").alias("charges"),
        *(expr(_BILLING_AGGREGATES[name]).alias(name) for name in measures),
    )
    return _with_previous_month(billing)


def _with_previous_month(df: DataFrame) -> DataFrame:
    """Add a ``month_before`` struct holding the row from exactly one month earlier, or null if there is none.

    Each row is exploded into two, keyed by its own date and by the date a month earlier, so that it shares a window
    partition with the earlier row. A self-join would give the same result, but scan the fact table twice.
    """
    exploded = df.selectExpr(
        "*",
        "posexplode(array(grain_date, add_months(grain_date, -1))) AS (months_back, seat)",
    )
    unshifted_row = when(expr("seat = grain_date"), struct(*df.columns))
    with_previous = exploded.withColumn(
        "month_before", F.max(unshifted_row).over(Window.partitionBy("seat"))
    )
    return with_previous.filter("months_back = 1").drop("months_back", "seat")
