"""Metric impact analysis for definition changes and late-arriving data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyseal.metrics.definitions import Catalog
from tallyseal.metrics.evaluate import Request, query_metrics
from tallyseal.operators.combine import full_outer_join
from tallyseal.sources.tables import TableProvider

_PERIOD_KEYS = ("metric", "grain", "metric_time")


def preview_override(
    facts: TableProvider, catalog: Catalog, measure: str, **changes: str
) -> DataFrame:
    """Return per-period values of every metric that depends on ``measure``, before and after overriding it."""
    requests = [(metric.name, metric.grain) for metric in catalog.dependents(measure)]
    catalog_versions = {
        "base_value": catalog,
        "override_value": catalog.override(measure, **changes),
    }
    metric_dfs = (
        query_metrics(facts, version, requests).withColumnRenamed(
            "metric_value", column
        )
        for column, version in catalog_versions.items()
    )
    return full_outer_join(metric_dfs, _PERIOD_KEYS).drop("grain")


def find_restatements(
    earlier: TableProvider,
    current: TableProvider,
    catalog: Catalog,
    requests: Sequence[Request],
    closed_before: date,
) -> DataFrame:
    """Compare two builds over the current build's periods that start before ``closed_before``.

    A period is ``restated`` if its values differ at all (no tolerance is applied) or only one build has a value.
    """
    metric_dfs = (
        query_metrics(facts, catalog, requests, exact=True).selectExpr(
            *_PERIOD_KEYS,
            f"metric_value AS {build}_value",
            f"exact_value AS {build}_exact",
            f"true AS in_{build}",
        )
        for build, facts in {"earlier": earlier, "current": current}.items()
    )
    closed_periods_df = full_outer_join(metric_dfs, _PERIOD_KEYS).filter(
        f"in_current AND metric_time < DATE '{closed_before}'"
    )
    return closed_periods_df.selectExpr(
        "metric",
        "metric_time AS period_start",
        "earlier_value",
        "current_value",
        "NOT (earlier_value <=> current_value AND earlier_exact <=> current_exact) AS restated",
    )
