"""End-to-end jobs over a folder of input tables. Each job writes to a new working directory on shared storage."""

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyseal.certification.certificates import GATE_NAMES, with_verdicts
from tallyseal.certification.gates import with_source
from tallyseal.evidence.folder import EvidenceFolder
from tallyseal.feeds.archive import restore_files
from tallyseal.metrics.project import MetricProject
from tallyseal.metrics.saas import SAAS_CATALOG, inject_refund_bug
from tallyseal.operators.combine import union_by_name
from tallyseal.plans.build import (
    FACTS,
    VIOLATIONS,
    build,
    check_warehouse,
    store_models,
)
from tallyseal.plans.by_period import PERIOD_COUNTS, certify_periods
from tallyseal.plans.certify import (
    build_and_certify,
    certify_csv_folder,
    certify_warehouse,
    explain_certificates,
)
from tallyseal.plans.daily import DailyRun
from tallyseal.plans.drills import (
    get_inputs_as_of,
    run_refund_bug_drill,
    run_restart_drill,
    snapshot_evidence,
)
from tallyseal.quality.query_checks import QueryCheck, list_violations
from tallyseal.quality.regression import load_model_tests, run_model_tests
from tallyseal.quality.screening import screen_inputs
from tallyseal.quality.tieout import tie_out_facts
from tallyseal.session import run_concurrently
from tallyseal.settings import DEFAULT_PERIOD, ReportingPeriod
from tallyseal.sources.scratch import new_scratch_path
from tallyseal.sources.tables import TableFolder, create_literal_df
from tallyseal.warehouse.freshness import FACT_DATE_COLUMNS
from tallyseal.warehouse.models import FACT_DERIVED_TABLES, Models, create_models

# SQL expression for the primary date of each warehouse table.
_DATE_EXPRESSIONS = {
    **FACT_DATE_COLUMNS,
    "dim_user": "signup_date",
    "dim_plan": "date(NULL)",
    "dim_date": "date_day",
    "time_spine": "date_day",
    "ref_metric_values": "grain_date",
    "cert_freshness": "max_event_date",
}
_TOTAL_COLUMNS = ("semantic_value", "reference_value")

_EXAMPLES = Path(__file__).parents[2] / "examples"

# Dates before, during and after a February ingestion outage, plus the end of the quarter.
_REPLAYED_DAYS = (
    date(2026, 2, 5),
    date(2026, 2, 9),
    date(2026, 2, 10),
    date(2026, 3, 31),
)


def build_warehouse(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build and write the warehouse, register its views, and return each table's row count and date range."""
    warehouse = build(
        spark,
        TableFolder(spark, data_dir),
        new_scratch_path(spark, "warehouse"),
        period,
    )
    warehouse.register_views()
    return union_by_name(
        warehouse[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"min({expr}) AS first_date",
            f"max({expr}) AS last_date",
        )
        for name, expr in _DATE_EXPRESSIONS.items()
    )


def check_suite(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build the warehouse and return the results of all its data quality checks."""
    inputs = TableFolder(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    build(spark, inputs, warehouse_dir, period)
    return check_warehouse(spark, inputs, warehouse_dir)


def fact_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize both fact tables and reconcile each period's row count and total against the raw feeds."""
    models = create_models(spark, data_dir)
    store_models(models, FACTS, new_scratch_path(spark, "warehouse"))
    return tie_out_facts(feeds=models.inputs, facts=models)


def certify(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    omit_refunds: bool = False,
) -> DataFrame:
    """Evaluate the three gates for every registered metric, write the evidence, and return the verdicts."""
    models, evidence = _prepare_certification(spark, data_dir, period)
    catalog = inject_refund_bug() if omit_refunds else SAAS_CATALOG
    certificates = certify_warehouse(
        models, models["metric_registry"], evidence, period.as_of, catalog
    )
    value_columns = [*_TOTAL_COLUMNS, "round(variance_pct, 4) AS variance_pct"]
    return with_verdicts(certificates).selectExpr(
        "metric",
        "owner",
        "definition_source",
        *GATE_NAMES,
        *value_columns,
        "certified",
        "checksum",
    )


def certify_from_csv(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Certify metrics from the archived CSV files and return each metric's verdict and freshness lag."""
    inputs = TableFolder(spark, data_dir)
    work_dir = new_scratch_path(spark, "csv-certification")
    registry = inputs["metric_registry"]
    restore_files(inputs["feed_lines"], f"{work_dir}/csv")
    certificates = certify_csv_folder(
        spark, f"{work_dir}/csv", registry, work_dir, period
    )
    return _verdicts_with_lags(certificates, registry, work_dir)


def certify_own_metrics(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    project_dir: str | Path = _EXAMPLES / "own_metrics",
) -> DataFrame:
    """Build and certify the custom metrics defined in a project (default: ``examples/own_metrics``)."""
    project = MetricProject.load(project_dir)
    work_dir = new_scratch_path(spark, "own-metrics")
    inputs = TableFolder(spark, data_dir)
    registry = project.registry(spark)
    project_args = project.catalog, project.limits(), project.golden, project.models
    return _verdicts_with_lags(
        build_and_certify(spark, inputs, registry, work_dir, period, *project_args),
        registry,
        work_dir,
    )


def certify_own_models(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    project_dir: str | Path = _EXAMPLES / "own_models",
) -> DataFrame:
    """Run a project's daily job on both the raw and the screened inputs (default: ``examples/own_models``).

    Returns one row per run and metric with the fact table's row count and lag, the run's violation count and failed
    stage, and the certificate's totals and verdict if the run reached certification.
    """
    project = MetricProject.load(project_dir)
    inputs = TableFolder(spark, data_dir)

    def run_daily_job(name: str) -> DataFrame:
        work_dir = new_scratch_path(spark, f"own-models-{name}")
        feeds = (
            screen_inputs(spark, inputs, f"{work_dir}/screened", period)
            if name == "screened"
            else inputs
        )
        daily_run = DailyRun.of_project(spark, feeds, project, work_dir, period)
        daily_run.run()
        return _outcome_by_metric(daily_run).select(lit(name).alias("run_name"), "*")

    return union_by_name(
        run_concurrently(
            spark, [partial(run_daily_job, name) for name in ("raw", "screened")]
        )
    )


def check_own_queries(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    project_dir: str | Path = _EXAMPLES / "own_checks",
) -> DataFrame:
    """Build the warehouse and list every violation of a project's query checks (default: ``examples/own_checks``).

    Each violation includes the subject id, the date, and the amount by which the rule is exceeded. A passing check
    produces one row with nulls in those columns.
    """
    project = MetricProject.load(project_dir)
    inputs = TableFolder(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    build(
        spark,
        inputs,
        warehouse_dir,
        period,
        project.limits(),
        project.golden,
        project.models,
    )
    checks = [check for check in project.checks if isinstance(check, QueryCheck)]
    report = check_warehouse(spark, inputs, warehouse_dir, checks, project.models)
    violations = TableFolder(spark, f"{warehouse_dir}/{VIOLATIONS}")
    return list_violations(
        report, violations, "subject_id bigint, period_start date, excess double"
    )


def model_regression_check(
    spark: SparkSession,
    data_dir: str,
    tests_file: str | Path = _EXAMPLES / "model_tests" / "changes.toml",
) -> DataFrame:
    """Return the rows that model changes would add or remove (default: two faulty changes to the fact tables).

    Each test in the file compares three columns: an id, a date and a value.
    """
    tests = load_model_tests(tests_file)
    work_dir = new_scratch_path(spark, "model-tests")
    return union_by_name(
        diff_df.select(lit(name), "*")
        .toDF(
            "test_name",
            "row_id",
            "period_start",
            "row_value",
            "expected_copies",
            "actual_copies",
        )
        .withColumn("row_value", col("row_value").cast("double"))
        for name, diff_df in run_model_tests(
            create_models(spark, data_dir), tests, work_dir
        ).items()
    )


def certify_by_period(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Certify metrics on per-period parity, write the evidence, and return the verdicts with the failed periods."""
    models, evidence = _prepare_certification(spark, data_dir, period)
    verdicts = with_verdicts(
        certify_periods(models, models["metric_registry"], evidence, period.as_of)
    )
    return verdicts.select(
        "metric",
        "owner",
        *GATE_NAMES,
        *PERIOD_COUNTS,
        "failed_periods",
        "certified",
        "checksum",
    )


def definition_bug_proof(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Show that only reconciliation detects the injected refund bug, and that restoring the definition fixes it."""
    models, evidence = _prepare_certification(spark, data_dir, period)
    store_models(models, FACT_DERIVED_TABLES, new_scratch_path(spark, "warehouse"))
    phases = run_refund_bug_drill(
        models, models["metric_registry"], evidence, period.as_of
    )
    return with_verdicts(phases).select(
        "phase", "metric", *_TOTAL_COLUMNS, *GATE_NAMES, "certified"
    )


def explain_metrics(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Certify with the refund bug injected, then report the likely cause of each stored certificate's variance."""
    models, evidence = _prepare_certification(spark, data_dir, period)
    certify_warehouse(
        models, models["metric_registry"], evidence, period.as_of, inject_refund_bug()
    )
    return explain_certificates(models, evidence)


def daily_certification_run(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Run the daily job on both the raw and the screened inputs, and return one row per run and stage."""
    inputs = TableFolder(spark, data_dir)
    runs = {
        "raw": DailyRun(
            spark,
            inputs,
            inputs["metric_registry"],
            new_scratch_path(spark, "daily-raw"),
            period,
        ).run,
        "screened": lambda: _create_screened_run(spark, data_dir, period).run(),
    }
    run_results = zip(runs, run_concurrently(spark, runs.values()), strict=True)
    stage_rows = [
        (name, *result) for name, results in run_results for result in results
    ]
    schema = "run_name string, stage string, status string, item_count bigint, failed_items bigint"
    return create_literal_df(spark, stage_rows, schema)


def daily_run_restart(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Interrupt the screened daily run during certification, restart it, and report the final evidence."""
    return run_restart_drill(_create_screened_run(spark, data_dir, period))


def daily_run_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the screened daily job for four run dates in one directory, and report the evidence after each run.

    The last run injects the refund bug. A failed run must not leave stale evidence from an earlier run in place.
    """
    inputs = TableFolder(spark, data_dir)
    work_dir = new_scratch_path(spark, "daily-series")

    def prepare_run(run_date: date) -> DailyRun:
        period = replace(DEFAULT_PERIOD, last_day=run_date, as_of=run_date)
        screened = screen_inputs(
            spark,
            get_inputs_as_of(inputs, run_date),
            f"{work_dir}/screened/{run_date}",
            period,
        )
        catalog = (
            inject_refund_bug() if run_date == _REPLAYED_DAYS[-1] else SAAS_CATALOG
        )
        return DailyRun(
            spark, screened, inputs["metric_registry"], work_dir, period, catalog
        )

    reports = []
    for daily_run in run_concurrently(
        spark, [partial(prepare_run, run_date) for run_date in _REPLAYED_DAYS]
    ):
        daily_run.run()
        reports.append(snapshot_evidence(daily_run))
    return union_by_name(reports)


def _verdicts_with_lags(
    certificates: DataFrame, registry: DataFrame, work_dir: str
) -> DataFrame:
    freshness = TableFolder(registry.sparkSession, f"{work_dir}/warehouse")[
        "cert_freshness"
    ]
    lags = (
        with_source(registry)
        .join(freshness, "source_name")
        .select("metric", "lag_days")
    )
    verdicts = with_verdicts(certificates).join(lags, "metric", "left")
    return verdicts.select(
        "metric", *GATE_NAMES, "lag_days", *_TOTAL_COLUMNS, "certified"
    )


def _outcome_by_metric(daily_run: DailyRun) -> DataFrame:
    violation_count = (
        daily_run.warehouse["check_report"].select(F.sum("failures")).scalar()
    )
    return (
        with_source(daily_run.registry)
        .select("metric", "source_name")
        .join(daily_run.warehouse["cert_freshness"], "source_name", "left")
        .join(with_verdicts(daily_run.evidence.certificates()), "metric", "left")
        .select(
            "metric",
            col("row_count").alias("fact_rows"),
            "lag_days",
            violation_count.alias("violations"),
            lit(daily_run.failed_stage()).cast("string").alias("failed_stage"),
            *_TOTAL_COLUMNS,
            "certified",
        )
    )


def _prepare_certification(
    spark: SparkSession, data_dir: str, period: ReportingPeriod
) -> tuple[Models, EvidenceFolder]:
    """Create the models and evidence folder, materializing the facts because certification reads each three times."""
    models = create_models(spark, data_dir, period)
    work_dir = new_scratch_path(spark, "certification")
    store_models(models, FACTS, f"{work_dir}/warehouse")
    return models, EvidenceFolder(spark, f"{work_dir}/evidence")


def _create_screened_run(
    spark: SparkSession, data_dir: str, period: ReportingPeriod
) -> DailyRun:
    inputs = TableFolder(spark, data_dir)
    work_dir = new_scratch_path(spark, "daily-screened")
    screened = screen_inputs(spark, inputs, f"{work_dir}/screened", period)
    return DailyRun(spark, screened, inputs["metric_registry"], work_dir, period)
