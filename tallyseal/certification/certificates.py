"""Certificates: one checksummed record per metric, containing the compared values and each gate's result."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from tallyseal.certification import gates
from tallyseal.functions.canonical_json import with_checksum
from tallyseal.settings import DEFAULT_LIMITS, GateLimits
from tallyseal.sources.tables import create_literal_df

GATE_NAMES = ("governed", "fresh", "reconciled")

# These are derived from a certificate's gates, so they are neither stored nor hashed. A skipped gate counts as failed.
IS_CERTIFIED = "forall(gates, gate -> gate.status <=> 'PASS')"
FAILED_GATES = "array_join(filter(gates, gate -> NOT gate.status <=> 'PASS').name, ',')"


def issue(
    gate_results: DataFrame, keys: Sequence[str] = (), extras: Sequence[str] = ()
) -> DataFrame:
    """Build certificates from registry rows with totals and all three gate results, keeping ``keys`` and ``extras``."""
    return with_checksum(
        gate_results.selectExpr(
            *keys,
            "metric",
            "owner",
            "definition_file AS definition_source",
            f"array({', '.join(GATE_NAMES)}) AS gates",
            "semantic_value",
            "reference_value",
            "variance_pct",
            "CAST(as_of AS STRING) AS as_of",
            *extras,
        )
    )


def with_verdicts(certificates: DataFrame) -> DataFrame:
    """Add a status column named after each gate, and a ``certified`` flag."""
    status_exprs = (
        f"gates[{index}].status AS {name}" for index, name in enumerate(GATE_NAMES)
    )
    return certificates.selectExpr("*", *status_exprs, f"{IS_CERTIFIED} AS certified")


def certify_registry(
    registry: DataFrame,
    defined_names: Iterable[str],
    governed_totals: DataFrame,
    golden_totals: DataFrame,
    freshness: DataFrame,
    as_of: date,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Issue one certificate per registered metric.

    A metric with no definition or golden total is marked as skipped rather than dropped.
    """
    # The totals are small enough to broadcast: one row per defined metric.
    metrics = (
        with_governance_and_freshness_gates(
            registry, defined_names, freshness, as_of, limits
        )
        .join(
            broadcast(governed_totals.select("metric", "semantic_value")),
            "metric",
            "left",
        )
        .join(
            broadcast(golden_totals.select("metric", "reference_value")),
            "metric",
            "left",
        )
    )
    return issue(gates.with_reconciled_gate(metrics, limits))


def with_governance_and_freshness_gates(
    registry: DataFrame,
    defined_names: Iterable[str],
    freshness: DataFrame,
    as_of: date,
    limits: GateLimits,
) -> DataFrame:
    """Add the two gates that need no metric evaluation to the registry. ``freshness`` has one row per fact table."""
    definitions = create_literal_df(
        registry.sparkSession, [[name] for name in defined_names], "metric string"
    )
    mismatch_summary = gates.summarize_name_mismatches(
        gates.stray_names(registry, definitions)
    )
    governed = mismatch_summary.select(gates.governed_gate(name_all=True)).scalar()
    sources = broadcast(
        freshness.selectExpr("source_name", "struct(max_event_date) AS source")
    )
    metrics = gates.with_source(registry).join(sources, "source_name", "left")
    return gates.with_fresh_gate(
        metrics.withColumns({"as_of": lit(as_of), "governed": governed}), limits
    )
