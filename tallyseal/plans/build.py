"""Rebuild the warehouse and run data quality checks on it."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyseal.golden.series import golden_series
from tallyseal.operators.combine import union_by_name
from tallyseal.quality.checks import Check, run_checks
from tallyseal.quality.query_checks import QueryCheck, run_query_checks
from tallyseal.quality.suite import WAREHOUSE_CHECKS
from tallyseal.session import run_concurrently
from tallyseal.settings import DEFAULT_LIMITS, GateLimits, ReportingPeriod
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT
from tallyseal.sources.tables import TableFolder, TableProvider
from tallyseal.warehouse.clustering import cluster_by_date, clustered
from tallyseal.warehouse.models import (
    FACT_DERIVED_TABLES,
    TABLES,
    GoldenValuesBuilder,
    Models,
    StoredWarehouse,
)
from tallyseal.warehouse.own_models import CustomModel

FACTS = (USAGE_FACT, REVENUE_FACT)

# Warehouse subdirectory that holds the failing rows of each query check.
VIOLATIONS = "violations"


def build(
    spark: SparkSession,
    inputs: TableProvider,
    warehouse_dir: str,
    period: ReportingPeriod,
    limits: GateLimits = DEFAULT_LIMITS,
    golden_builder: GoldenValuesBuilder = golden_series,
    custom_models: Sequence[CustomModel] = (),
) -> Models:
    """Build and overwrite all eight warehouse tables. Inputs are used as is, including invalid records.

    ``custom_models`` are materialized in order after the star schema, each as a temporary view or an additional table.
    The raw feeds are read once: downstream models read the persisted fact tables, which are clustered by period.
    """
    models = Models(spark, inputs, period, limits, golden_builder, custom_models)
    for fact in FACTS:
        models[fact] = clustered(fact, models[fact])
    store_models(
        models,
        (name for name in TABLES if name not in FACT_DERIVED_TABLES),
        warehouse_dir,
    )
    for model in custom_models:
        _materialize(model, models, TableFolder(spark, warehouse_dir))
    store_models(models, FACT_DERIVED_TABLES, warehouse_dir)
    return models


def store_models(models: Models, names: Iterable[str], warehouse_dir: str) -> None:
    """Write models that do not depend on each other."""
    warehouse = TableFolder(models.spark, warehouse_dir)
    run_concurrently(
        models.spark, [partial(models.store, name, warehouse) for name in names]
    )


def check_warehouse(
    spark: SparkSession,
    inputs: TableProvider,
    warehouse_dir: str,
    checks: Sequence[Check | QueryCheck] = WAREHOUSE_CHECKS,
    custom_models: Sequence[CustomModel] = (),
) -> DataFrame:
    """Run data quality checks on the inputs and warehouse tables, and return the report.

    The report is written to the warehouse as ``check_report``, and the failing rows of each query check are written
    to ``violations/<check>``.
    """
    warehouse = TableFolder(spark, warehouse_dir)
    tables = StoredWarehouse(warehouse, inputs, custom_models)
    query_checks = [check for check in checks if isinstance(check, QueryCheck)]
    declarative_checks = [
        check for check in checks if not isinstance(check, QueryCheck)
    ]
    reports = [run_checks(tables, declarative_checks)] if declarative_checks else []
    reports.append(
        run_query_checks(
            tables, query_checks, TableFolder(spark, f"{warehouse_dir}/{VIOLATIONS}")
        )
    )
    warehouse.write("check_report", union_by_name(reports))
    return warehouse["check_report"]


def describe_failed_checks(report: DataFrame) -> list[str]:
    """Return a message for each check in the report that did not pass."""
    label_expr = (
        "concat(check_name, coalesce(concat(' of ', table_name, '.', column_name), ''))"
    )
    message_expr = f"concat({label_expr}, coalesce(concat(' failed on ', failures, ' rows'), ' could not be evaluated'))"
    return sorted(
        message
        for (message,) in report.filter("status != 'PASS'")
        .selectExpr(message_expr)
        .collect()
    )


def _materialize(model: CustomModel, models: Models, warehouse: TableFolder) -> None:
    if not model.is_table:
        models[model.name].createOrReplaceTempView(model.name)
        return
    if model.dated_by:
        models[model.name] = cluster_by_date(models[model.name], model.dated_by)
    models.store(model.name, warehouse)
