"""Per-period and three-way parity checks that go beyond comparing two totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyseal.functions.comparison import comparison_status
from tallyseal.functions.exact import sum_decimals
from tallyseal.functions.periods import GRAINS
from tallyseal.golden.series import golden_series, series_totals
from tallyseal.metrics.definitions import Catalog
from tallyseal.metrics.evaluate import metric_totals, query_metrics
from tallyseal.metrics.views import ACTIVE_USERS_VIEW, NET_MRR_VIEW
from tallyseal.operators.combine import full_outer_join
from tallyseal.settings import DEFAULT_LIMITS, GateLimits
from tallyseal.sources.schemas import USAGE_FACT
from tallyseal.sources.tables import TableProvider

# Grain overrides for metrics whose golden series is stored at a different grain than their totals use.
_GOLDEN_GRAINS = {"storage_gb_active": "day"}

# Maps each metric supported by the active users view to its (measure, grain).
_USAGE_VIEW_METRICS = {
    "dau": ("active_users", "day"),
    "wau": ("active_users", "week"),
    "mau": ("active_users", "month"),
    "storage_gb_active": ("storage_gb_active", "day"),
}


def period_parity(
    tables: TableProvider, catalog: Catalog, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare governed and golden values for every period on either side, so that errors cannot cancel out."""
    status = _parity_status("semantic_value", "reference_value", catalog, limits)
    return period_pairs(tables, catalog).withColumn("status", status)


def period_pairs(tables: TableProvider, catalog: Catalog) -> DataFrame:
    """Full outer join governed and golden values on ``metric`` and ``period_start``. Null periods match."""
    requests = [
        (metric.name, _GOLDEN_GRAINS.get(metric.name, metric.grain))
        for metric in catalog.metrics
    ]
    governed_df = query_metrics(tables, catalog, requests)
    dfs = [
        governed_df.selectExpr(
            "metric", "metric_time AS period_start", "metric_value AS semantic_value"
        ),
        tables["ref_metric_values"].withColumnRenamed("grain_date", "period_start"),
    ]
    return full_outer_join(dfs, ["metric", "period_start"])


def three_way_parity(
    tables: TableProvider, catalog: Catalog, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare metric view totals with both the governed and the golden totals."""
    metric_names = [*_USAGE_VIEW_METRICS, "net_mrr"]
    dfs = [
        metric_totals(tables, catalog, metric_names).drop("period_count"),
        series_totals(golden_series(tables, metric_names)).drop("period_count"),
        _view_totals(tables),
    ]
    status_cols = {
        "view_vs_governed": _parity_status(
            "view_value", "semantic_value", catalog, limits
        ),
        "view_vs_golden": _parity_status(
            "view_value", "reference_value", catalog, limits
        ),
    }
    comparison_df = full_outer_join(dfs, ["metric"]).withColumns(status_cols)
    return comparison_df.selectExpr(
        "*", "view_vs_governed = 'PASS' AND view_vs_golden = 'PASS' AS all_agree"
    )


def _view_totals(tables: TableProvider) -> DataFrame:
    metric_structs = ", ".join(
        f"struct('{metric}' AS metric, if(grain = '{grain}', double({measure}), NULL) AS value)"
        for metric, (measure, grain) in _USAGE_VIEW_METRICS.items()
    )
    # The governed and golden queries also repartition the fact table by user, so all three reuse one shuffle.
    partitioned_tables = {USAGE_FACT: tables[USAGE_FACT].repartition("user_id")}
    usage_df = ACTIVE_USERS_VIEW.over_time(
        partitioned_tables, "activity_day", GRAINS
    ).selectExpr(f"inline(array({metric_structs}))")
    revenue_df = NET_MRR_VIEW.query(tables).selectExpr(
        "'net_mrr' AS metric", "net_mrr AS value"
    )
    return (
        usage_df.union(revenue_df)
        .groupBy("metric")
        .agg(sum_decimals("value", places=18).alias("view_value"))
    )


def _parity_status(
    actual: str, expected: str, catalog: Catalog, limits: GateLimits
) -> Column:
    exact_status, approx_status = (
        comparison_status(actual, expected, limits.tolerance, exact_when=flag)
        for flag in ("true", "false")
    )
    return when(col("metric").isin(catalog.counts), exact_status).otherwise(
        approx_status
    )
