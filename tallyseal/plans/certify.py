"""Certify a warehouse's registered metrics and diagnose variances in the resulting certificates."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_element_at

from tallyseal.certification.certificates import certify_registry
from tallyseal.certification.diagnosis import diagnose_variance, compute_refund_total
from tallyseal.evidence.folder import EvidenceFolder
from tallyseal.feeds.loader import load_feeds
from tallyseal.golden.series import golden_series, series_totals
from tallyseal.metrics.definitions import Catalog
from tallyseal.metrics.evaluate import metric_totals
from tallyseal.metrics.saas import SAAS_CATALOG
from tallyseal.plans.build import build
from tallyseal.settings import DEFAULT_LIMITS, GateLimits, ReportingPeriod
from tallyseal.sources.schemas import REVENUE_FACT
from tallyseal.sources.scratch import checkpointed
from tallyseal.sources.tables import TableProvider
from tallyseal.warehouse.models import GoldenValuesBuilder
from tallyseal.warehouse.own_models import CustomModel


def certify_warehouse(
    warehouse: TableProvider,
    registry: DataFrame,
    evidence: EvidenceFolder,
    as_of: date,
    catalog: Catalog = SAAS_CATALOG,
    limits: GateLimits = DEFAULT_LIMITS,
    on_stored: Callable[[str], None] = lambda artifact: None,
) -> DataFrame:
    """Validate every registered metric, overwrite the evidence regardless of outcome, and return the certificates.

    ``catalog`` affects only the semantic values, not the reference values. ``on_stored`` is called with the name of
    each evidence artifact after it is written.
    """
    semantic = metric_totals(warehouse, catalog)
    golden = series_totals(warehouse["ref_metric_values"])
    freshness = warehouse["cert_freshness"]
    certificates = checkpointed(
        certify_registry(
            registry, catalog.names, semantic, golden, freshness, as_of, limits
        )
    )
    evidence.replace(certificates, on_stored=on_stored)
    return certificates


def certify_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    registry: DataFrame,
    output_dir: str,
    period: ReportingPeriod,
    catalog: Catalog = SAAS_CATALOG,
    limits: GateLimits = DEFAULT_LIMITS,
    golden_builder: GoldenValuesBuilder = golden_series,
    custom_models: Sequence[CustomModel] = (),
) -> DataFrame:
    """Load CSV feeds, build the warehouse and certify its metrics, skipping data quality checks.

    Output is written to ``inputs``, ``warehouse`` and ``evidence`` under ``output_dir``.
    """
    inputs = load_feeds(spark, csv_dir, f"{output_dir}/inputs")
    return build_and_certify(
        spark,
        inputs,
        registry,
        output_dir,
        period,
        catalog,
        limits,
        golden_builder,
        custom_models,
    )


def build_and_certify(
    spark: SparkSession,
    inputs: TableProvider,
    registry: DataFrame,
    output_dir: str,
    period: ReportingPeriod,
    catalog: Catalog = SAAS_CATALOG,
    limits: GateLimits = DEFAULT_LIMITS,
    golden_builder: GoldenValuesBuilder = golden_series,
    custom_models: Sequence[CustomModel] = (),
) -> DataFrame:
    """Build the warehouse and certify its metrics, skipping data quality checks.

    Output is written to ``warehouse`` and ``evidence`` under ``output_dir``.
    """
    warehouse = build(
        spark,
        inputs,
        f"{output_dir}/warehouse",
        period,
        limits,
        golden_builder,
        custom_models,
    )
    evidence = EvidenceFolder(spark, f"{output_dir}/evidence")
    return certify_warehouse(
        warehouse, registry, evidence, period.as_of, catalog, limits
    )


def explain_certificates(
    warehouse: TableProvider, evidence: EvidenceFolder, metric: str | None = None
) -> DataFrame:
    """Diagnose the stored certificates, optionally for a single metric. Metrics without a certificate are omitted."""
    certificates = evidence.certificates()
    if metric is not None:
        certificates = certificates.filter(col("metric") == metric)
    # The refund total is a single row, so use a scalar subquery instead of a join.
    refunds = (
        compute_refund_total(warehouse[REVENUE_FACT])
        .selectExpr("map(metric, refund_total)")
        .scalar()
    )
    diagnosis_df = diagnose_variance(
        certificates.withColumn("refund_total", try_element_at(refunds, "metric"))
    )
    total_cols = ["semantic_value", "reference_value", "refund_total"]
    return diagnosis_df.select(
        "metric", *total_cols, "cause", "confidence", "explanation"
    )
