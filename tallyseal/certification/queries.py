"""Predefined gate, parity and diagnostic queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyseal.certification import drilldown, lineage, parity, team_runs
from tallyseal.certification.certificates import with_verdicts
from tallyseal.certification.diagnosis import diagnose_variance, compute_refund_total
from tallyseal.certification.gates import with_reconciled_gate
from tallyseal.metrics.saas import SAAS_CATALOG
from tallyseal.settings import DEFAULT_LIMITS, DEFAULT_PERIOD, ReportingPeriod
from tallyseal.sources.schemas import REVENUE_FACT
from tallyseal.sources.scratch import new_scratch_path, stored
from tallyseal.sources.tables import TableFolder
from tallyseal.warehouse.models import Models, create_models


def gate_governed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's registered and defined metric names match, and list those missing from either side."""
    runs, readings, definitions = _read_run_inputs(spark, data_dir)
    result_df = team_runs.evaluate_governance(
        runs, team_runs.find_unmatched_names_by_run(readings, definitions)
    )
    return result_df.select(
        "run_id", "governed.status", "undefined_metrics", "unregistered_metrics"
    )


def gate_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of each reading's source, which is determined by the reading's grain."""
    inputs = TableFolder(spark, data_dir)
    result_df = team_runs.evaluate_freshness(
        inputs["metric_readings"], inputs["cert_runs"]
    )
    return result_df.select("reading_id", "source_name", "lag_days", "fresh.status")


def gate_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reading's two totals and return the status and variance."""
    result_df = with_reconciled_gate(
        TableFolder(spark, data_dir)["metric_readings"], DEFAULT_LIMITS
    )
    return result_df.select("reading_id", "reconciled.status", "variance_pct")


def issue_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certify all team runs, write the certificates as JSON, then read them back and return their results."""
    store = team_runs.CertificateStore(
        spark, new_scratch_path(spark, "team-certificates")
    )
    store.issue(*_read_run_inputs(spark, data_dir))
    id_cols = ["reading_id", "run_id", "metric", "owner", "definition_source", "as_of"]
    return with_verdicts(store.read()).select(
        *id_cols, "governed", "fresh", "reconciled", "certified", "checksum"
    )


def variance_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely cause of the variance between each reading's totals."""
    diagnosis_df = diagnose_variance(TableFolder(spark, data_dir)["metric_readings"])
    return diagnosis_df.select(
        "reading_id", "cause", "confidence", "factor", "explanation"
    )


def refund_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the refunds in the revenue fact table. Omitting refunds overstates net revenue by this amount."""
    return compute_refund_total(create_models(spark, data_dir)[REVENUE_FACT])


def parity_by_period(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compare governed and golden values for each period."""
    return parity.period_parity(
        _models_with_materialized_revenue(spark, data_dir, period), SAAS_CATALOG
    )


def parity_three_way(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile metric view totals with both the governed and the golden totals."""
    return parity.three_way_parity(
        _models_with_materialized_revenue(spark, data_dir, period), SAAS_CATALOG
    )


def missing_distinct_proof(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Simulate counting active users without ``DISTINCT`` and return the gate results and diagnosis."""
    return drilldown.simulate_row_count_bugs(
        create_models(spark, data_dir, period), SAAS_CATALOG
    )


def period_shift_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsetting monthly errors that booking refunds in their arrival month would cause."""
    inputs = TableFolder(spark, data_dir)
    return drilldown.find_period_shifts(
        drilldown.revenue_by_refund_arrival(inputs["subscriptions"], inputs["refunds"])
    )


def variance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the variance from omitted refunds by month and plan."""
    return drilldown.segment_variance(
        create_models(spark, data_dir)[REVENUE_FACT], "plan_id", "mrr_amount"
    )


def metric_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's direct and transitive dependencies, for impact analysis of definition changes."""
    return lineage.upstream_metrics(TableFolder(spark, data_dir)["metric_definitions"])


def check_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted definitions that cannot be evaluated because of duplicates, cycles or missing inputs."""
    return lineage.find_definition_errors(
        TableFolder(spark, data_dir)["metric_definitions"]
    )


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the upstream root cause for each metric that fails reconciliation."""
    inputs = TableFolder(spark, data_dir)
    return lineage.find_root_causes(
        inputs["metric_readings"], inputs["metric_definitions"]
    )


def _models_with_materialized_revenue(
    spark: SparkSession, data_dir: str, period: ReportingPeriod
) -> Models:
    """Materialize the revenue fact so a comparison nets refunds only once. The usage rollup's shuffle is already reused."""
    models = create_models(spark, data_dir, period)
    models[REVENUE_FACT] = stored(models[REVENUE_FACT])
    return models


def _read_run_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = TableFolder(spark, data_dir)
    return inputs["cert_runs"], inputs["metric_readings"], inputs["metric_definitions"]
