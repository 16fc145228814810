"""Locate the variance caused by a faulty metric definition, and check whether reconciliation would detect it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, try_divide, when

from tallyseal.certification.diagnosis import diagnose_variance
from tallyseal.functions.comparison import comparison_status
from tallyseal.functions.exact import from_cents, to_cents
from tallyseal.functions.periods import month_number, period_start
from tallyseal.golden.series import golden_series, series_totals
from tallyseal.metrics.definitions import Catalog
from tallyseal.metrics.evaluate import metric_totals
from tallyseal.operators.combine import union_by_name
from tallyseal.operators.skew import salted_lookup
from tallyseal.settings import DEFAULT_LIMITS
from tallyseal.sources.schemas import USAGE_FACT
from tallyseal.sources.tables import TableProvider
from tallyseal.warehouse.facts import CHARGE_KEY


def segment_variance(
    revenue: DataFrame,
    segment_col: str,
    governed_amount: str,
    tolerance: float = DEFAULT_LIMITS.tolerance,
) -> DataFrame:
    """Compare a revenue expression to ``net_amount`` per month and segment, with its share of the monthly variance."""
    segment_months = (
        revenue.dropna(subset=["month_start", "mrr_amount"])
        .groupBy(period_start("month_start", "month").alias("month_start"), segment_col)
        .agg(
            F.sum(to_cents(governed_amount)).alias("governed"),
            F.sum(to_cents("net_amount")).alias("golden"),
        )
    )
    diff = expr("governed - golden")
    monthly_diff = F.sum(diff).over(Window.partitionBy("month_start"))
    return segment_months.select(
        "month_start",
        segment_col,
        *_comparison_columns(),
        try_divide(diff.cast("double"), monthly_diff.cast("double")).alias(
            "share_of_month"
        ),
    ).withColumn(
        "status", comparison_status("semantic_value", "reference_value", tolerance)
    )


def revenue_by_refund_arrival(
    subscriptions: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Compute monthly net revenue in cents, booking refunds by charge month (``golden``) or arrival (``governed``)."""
    charges = subscriptions.dropna(subset=["period_month", "mrr_amount"])
    cents = to_cents("mrr_amount")
    charge_entries = charges.select(
        col("period_month").alias("day"), cents.alias("governed"), cents.alias("golden")
    )

    key_counts = charges.groupBy(*CHARGE_KEY).agg(count("*").alias("copies"))
    matched = salted_lookup(
        refunds.dropna(subset=["refund_amount"]),
        key_counts,
        CHARGE_KEY,
        ["refund_id"],
        "inner",
    )
    refund_entries = matched.withColumn(
        "cents", -to_cents("refund_amount") * col("copies")
    ).selectExpr(
        """
        inline(array(
            struct(CAST(loaded_at AS DATE) AS day, cents AS governed, 0L AS golden),
            struct(period_month AS day, 0L AS governed, cents AS golden)))"""
    )
    return (
        charge_entries.union(refund_entries)
        .groupBy(period_start("day", "month").alias("month_start"))
        .agg(F.sum("governed").alias("governed"), F.sum("golden").alias("golden"))
    )


def find_period_shifts(
    months: DataFrame, tolerance: float = DEFAULT_LIMITS.tolerance
) -> DataFrame:
    """Flag months whose variance has the opposite sign to an adjacent month's, which an overall total would hide.

    ``months`` has one row per ``month_start`` with ``governed`` and ``golden`` amounts in cents.
    """
    diff = expr("governed - golden")
    by_month = Window.orderBy(month_number("month_start"))
    adjacent_window = by_month.rangeBetween(-1, 1)
    sign_flips = (F.min(diff).over(adjacent_window) < 0) & (
        F.max(diff).over(adjacent_window) > 0
    )
    cum_diff = from_cents(F.sum(diff).over(by_month))
    compared = months.select(
        "month_start",
        *_comparison_columns(),
        cum_diff.alias("carried"),
        sign_flips.alias("offset"),
    )
    is_reconciled = (
        comparison_status("semantic_value", "reference_value", tolerance) == "PASS"
    )
    cause = (
        when(is_reconciled, "none")
        .when(col("offset"), "period_shift")
        .otherwise("unclassified")
    )
    return compared.withColumn("cause", cause).drop("offset")


def simulate_row_count_bugs(tables: TableProvider, catalog: Catalog) -> DataFrame:
    """Reconcile and diagnose active users as if the measure counted fact rows or event rows instead of users."""
    faulty = catalog.override("active_users", agg="count")
    names = [
        metric.name
        for metric in catalog.dependents("active_users")
        if not metric.inputs
    ]
    inputs_by_bug = {
        "fact_rows": tables[USAGE_FACT],
        "event_rows": tables["stg_usage_events"].withColumnRenamed(
            "event_date", "date_day"
        ),
    }
    governed = union_by_name(
        metric_totals({USAGE_FACT: df}, faulty, names).selectExpr(
            f"'{bug}' AS bug", "metric", "semantic_value"
        )
        for bug, df in inputs_by_bug.items()
    )
    golden = series_totals(golden_series(tables, names))
    return diagnose_variance(governed.join(broadcast(golden), "metric", "left")).select(
        "bug",
        "metric",
        "semantic_value",
        "reference_value",
        comparison_status(
            "semantic_value", "reference_value", tolerance=0, exact_when="true"
        ).alias("reconciled"),
        "inflation",
        "cause",
    )


def _comparison_columns() -> list[Column]:
    return [
        from_cents("governed").alias("semantic_value"),
        from_cents("golden").alias("reference_value"),
        from_cents("governed - golden").alias("difference"),
    ]
