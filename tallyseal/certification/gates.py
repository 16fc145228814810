"""The gates that a metric must pass: governed, fresh and reconciled.

A gate's result is a struct of its ``name``, a ``status`` of ``PASS``, ``FAIL`` or ``SKIP``, and a ``detail`` text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, format_string, lit, struct

from tallyseal.functions.comparison import (
    comparison_status,
    variance_pct,
    variance_text,
)
from tallyseal.settings import GateLimits
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT


def stray_names(
    registered: DataFrame, defined: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``metric`` names that are ``undefined`` or ``unregistered``, overall or per ``by`` key."""
    return (
        registered.selectExpr(*by, "metric", "true AS in_registry")
        .union(defined.selectExpr(*by, "metric", "false"))
        .filter("metric IS NOT NULL")
        .groupBy(*by, "metric")
        .agg(
            expr("bool_and(in_registry) AS undefined"),
            expr("NOT bool_or(in_registry) AS unregistered"),
        )
        .filter("undefined OR unregistered")
    )


def summarize_name_mismatches(
    mismatches: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of :func:`stray_names` for each key that has mismatches.

    For each side (``undefined`` and ``unregistered``), ``<side>_count`` is the number of names, ``<side>_first`` the
    first in sort order, ``<side>_digest`` a hash of the whole set, and ``<side>_metrics`` a sorted, comma-separated
    list. Names are only collected if a list column is selected.
    """
    agg_exprs = [
        expr(agg_sql)
        for side in ("undefined", "unregistered")
        for agg_sql in (
            f"count_if({side}) AS {side}_count",
            f"min(if({side}, metric, NULL)) AS {side}_first",
            f"hex(bit_xor(if({side}, xxhash64(metric), NULL))) AS {side}_digest",
            f"array_join(sort_array(collect_list(if({side}, metric, NULL))), ',') AS {side}_metrics",
        )
    ]
    return mismatches.groupBy(*by).agg(*agg_exprs)


def governed_gate(name_all: bool) -> Column:
    """Build the ``governed`` gate from :func:`summarize_name_mismatches` columns. Any mismatch fails every metric.

    The detail message is copied into every certificate. For runs of unbounded size, pass ``name_all=False`` so that
    it holds a digest instead of the full list; the names are then stored once, alongside the certificates.
    """

    def format_error(side: str, label: str) -> str:
        suffix = (
            f"if({side}_count > 1, concat(' and others (set ', {side}_digest, ')'), '')"
        )
        names = f"{side}_metrics" if name_all else f"concat({side}_first, {suffix})"
        return (
            f"if({side}_count > 0, concat({side}_count, ' {label}: ', {names}), NULL)"
        )

    errors = f"{format_error('undefined', 'not defined')}, {format_error('unregistered', 'not registered')}"
    has_mismatch = "undefined_count + unregistered_count > 0"
    detail = f"if({has_mismatch}, concat_ws('; ', {errors}), 'every metric is both registered and defined')"
    return _gate("governed", expr(f"if({has_mismatch}, 'FAIL', 'PASS')"), expr(detail))


def with_source(metrics: DataFrame) -> DataFrame:
    """Add the ``source_name`` to check for freshness: the usage fact for daily ``grain``, otherwise the revenue fact.

    A ``source_name`` column in the registry can override this default for individual metrics.
    """
    default_source = f"if(grain = 'day', '{USAGE_FACT}', '{REVENUE_FACT}')"
    source_override = "source_name" if "source_name" in metrics.columns else "NULL"
    return metrics.withColumn(
        "source_name", expr(f"coalesce({source_override}, {default_source})")
    )


def with_fresh_gate(metrics: DataFrame, limits: GateLimits) -> DataFrame:
    """Add ``lag_days`` and the ``fresh`` gate, computed from ``as_of``, ``source_name`` and the ``source`` struct.

    The gate is skipped if the source was not reported, and fails if its ``max_event_date`` is null.
    """
    max_lag_by_source = {
        REVENUE_FACT: limits.monthly_lag_days,
        **limits.lag_days_by_source,
    }
    cases = " ".join(
        f"WHEN '{source}' THEN {days:d}" for source, days in max_lag_by_source.items()
    )
    max_lag = f"CASE source_name {cases} ELSE {limits.daily_lag_days:d} END"
    status = f"CASE WHEN source IS NULL THEN 'SKIP' WHEN lag_days <= {max_lag} THEN 'PASS' ELSE 'FAIL' END"
    detail = f"""
        concat(source_name, CASE
            WHEN source IS NULL THEN ' was not reported'
            WHEN lag_days IS NULL THEN ' has no dated rows'
            ELSE concat(' lags by ', lag_days, ' days; the limit is ', {max_lag})
        END)"""
    with_lag = metrics.selectExpr(
        "*", "CAST(datediff(as_of, source.max_event_date) AS BIGINT) AS lag_days"
    )
    return with_lag.withColumn("fresh", _gate("fresh", expr(status), expr(detail)))


def with_reconciled_gate(metrics: DataFrame, limits: GateLimits) -> DataFrame:
    """Add ``variance_pct`` and the ``reconciled`` gate, from ``kind``, ``semantic_value`` and ``reference_value``."""
    status = comparison_status(
        "semantic_value",
        "reference_value",
        limits.tolerance,
        exact_when="kind = 'count'",
    )
    detail_prefix = expr("""concat(
        'governed ', coalesce(string(semantic_value), 'missing'),
        ', golden ', coalesce(string(reference_value), 'missing'),
        ', variance ')""")
    with_variance = metrics.withColumn(
        "variance_pct", variance_pct("semantic_value", "reference_value")
    )
    detail = concat(detail_prefix, variance_text("variance_pct"))
    return with_variance.withColumn("reconciled", _gate("reconciled", status, detail))


def with_period_gate(metrics: DataFrame) -> DataFrame:
    """Add the ``reconciled`` gate, computed from ``periods_passed``, ``periods_failed`` and ``periods_skipped``.

    The gate passes only if there is at least one period and all periods pass.
    """
    status = """
        CASE WHEN periods_failed > 0 THEN 'FAIL' WHEN periods_skipped > 0 OR periods_passed = 0 THEN 'SKIP'
        ELSE 'PASS' END"""
    count_cols = ("periods_passed", "periods_failed", "periods_skipped")
    detail = format_string(
        "%d periods agree, %d differ and %d have only one value", *count_cols
    )
    return metrics.withColumn("reconciled", _gate("reconciled", expr(status), detail))


def _gate(name: str, status: Column, detail: Column) -> Column:
    return struct(
        lit(name).alias("name"), status.alias("status"), detail.alias("detail")
    )
