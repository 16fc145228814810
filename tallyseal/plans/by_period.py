"""Certify metrics per period, since offsetting errors in different months cancel out in a total."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, struct

from tallyseal.certification.certificates import (
    issue,
    with_governance_and_freshness_gates,
)
from tallyseal.certification.gates import with_period_gate
from tallyseal.certification.parity import period_pairs
from tallyseal.evidence.folder import EvidenceFolder
from tallyseal.functions.comparison import comparison_status, variance_pct
from tallyseal.functions.exact import sum_decimals
from tallyseal.metrics.definitions import Catalog
from tallyseal.metrics.saas import SAAS_CATALOG
from tallyseal.settings import DEFAULT_LIMITS, GateLimits
from tallyseal.sources.scratch import checkpointed, stored
from tallyseal.sources.tables import TableProvider

PERIOD_COUNTS = {
    "periods_passed": "PASS",
    "periods_failed": "FAIL",
    "periods_skipped": "SKIP",
}
_PERIOD_LISTS = {"failed_periods": "FAIL", "skipped_periods": "SKIP"}


def certify_periods(
    warehouse: TableProvider,
    registry: DataFrame,
    evidence: EvidenceFolder,
    as_of: date,
    catalog: Catalog = SAAS_CATALOG,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Validate every registered metric per period, overwrite the evidence, and return the certificates.

    Each certificate counts periods by status, lists the failed and skipped ones, and reports the worst period's
    variance. Every period's semantic value, reference value and status are written alongside it as ``periods.parquet``.
    """
    status = comparison_status(
        "semantic_value",
        "reference_value",
        limits.tolerance,
        exact_when="kind = 'count'",
    )
    pairs = period_pairs(warehouse, catalog).dropna(
        how="all", subset=["semantic_value", "reference_value"]
    )
    period_results = stored(
        pairs.join(registry, "metric").select(*pairs.columns, status.alias("status"))
    )

    gates_df = with_governance_and_freshness_gates(
        registry, catalog.names, warehouse["cert_freshness"], as_of, limits
    )
    period_defaults = dict.fromkeys(PERIOD_COUNTS, 0) | dict.fromkeys(_PERIOD_LISTS, "")
    summary_df = gates_df.join(_tallies(period_results), "metric", "left").fillna(
        period_defaults
    )
    certificates = checkpointed(
        issue(with_period_gate(summary_df), extras=list(period_defaults))
    )
    evidence.replace(certificates, period_results)
    return certificates


def _tallies(period_results: DataFrame) -> DataFrame:
    """Aggregate period results to one row per metric. Each list has at most one entry per date in the fact tables."""
    entry = "struct(period_start IS NULL AS undated, period_start, coalesce(string(period_start), 'null') AS label)"
    period_lists = (
        expr(
            f"array_join(sort_array(collect_list(if(status = '{status}', {entry}, NULL))).label, ',') AS {name}"
        )
        for name, status in _PERIOD_LISTS.items()
    )
    variance = variance_pct("semantic_value", "reference_value")
    return period_results.groupBy("metric").agg(
        *(
            expr(f"count_if(status = '{status}') AS {name}")
            for name, status in PERIOD_COUNTS.items()
        ),
        *period_lists,
        *(
            sum_decimals(name, places=10).alias(name)
            for name in ("semantic_value", "reference_value")
        ),
        max_by(variance, struct(F.abs(variance), variance)).alias("variance_pct"),
    )
