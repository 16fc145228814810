"""Data quality checks defined as SQL queries, including joins and aggregates. All violating rows are stored."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark import errors
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import CalendarIntervalType, NullType, StructType

from tallyseal.errors import DefinitionError
from tallyseal.operators.combine import union_by_name
from tallyseal.operators.sql_query import KnownTables, SqlQuery
from tallyseal.session import run_concurrently
from tallyseal.sources.schemas import SCHEMAS
from tallyseal.sources.tables import TableFolder, create_empty_df, create_literal_df
from tallyseal.warehouse.own_models import validate_identifier

# Deterministic query errors that recur on the same data. Other errors may be cluster failures and are propagated.
_QUERY_ERRORS = (
    DefinitionError,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.NumberFormatException,
    errors.SparkRuntimeException,
)


@dataclass(frozen=True)
class QueryCheck:
    """Custom SQL check. Each row the query returns is a violation, regardless of its schema."""

    name: str
    query: SqlQuery

    def __post_init__(self) -> None:
        validate_identifier("check", self.name)


def run_query_checks(
    tables: KnownTables, checks: Sequence[QueryCheck], violations: TableFolder
) -> DataFrame:
    """Overwrite the table named after each check with its violations, and return one report row per check.

    The checks run concurrently, once each. A query that cannot be evaluated does not stop the others: its check gets
    status ``ERROR`` and a null failure count, and its table contains the ``error`` message.
    """
    spark = violations.spark
    if len({check.name for check in checks}) < len(checks):
        raise DefinitionError(
            "two checks have the same name, under which only one can store its rows"
        )

    def run_check(check: QueryCheck) -> tuple:
        try:
            violations.write(
                check.name, _make_parquet_compatible(check.query.over(spark, tables))
            )
        except _QUERY_ERRORS as error:
            violations.write(
                check.name, create_literal_df(spark, [[str(error)]], "error string")
            )
            return None, None, check.name, None, "ERROR"
        source_tables = ",".join(
            name for name in check.query.relations(spark) if name in tables
        )
        failures = violations.undeclared(check.name).count()
        return source_tables, None, check.name, failures, "FAIL" if failures else "PASS"

    results = run_concurrently(spark, [partial(run_check, check) for check in checks])
    return create_literal_df(spark, results, SCHEMAS["check_report"])


def list_violations(
    report: DataFrame, violations: TableFolder, schema_ddl: str
) -> DataFrame:
    """Return the stored violations of a report's query checks, with each check's name, ``status`` and ``failures``.

    ``schema_ddl`` defines the violation columns to return; columns missing from a check's output are null. A check
    that passed or errored produces one row with nulls in those columns.
    """
    spark = violations.spark
    schema = StructType.fromDDL(schema_ddl)
    result_dfs = [
        create_empty_df(
            spark, f"check_name string, {schema_ddl}, status string, failures bigint"
        )
    ]
    for name, status, failures in report.select(
        "check_name", "status", "failures"
    ).collect():
        df = (
            violations.undeclared(name)
            if status == "FAIL"
            else spark.range(1, numPartitions=1).select()
        )
        value_cols = (
            col(field.name).cast(field.dataType)
            for field in schema
            if field.name in df.columns
        )
        check_cols = {
            "check_name": lit(name),
            "status": lit(status),
            "failures": lit(failures).cast("long"),
        }
        result_dfs.append(df.select(*value_cols).withColumns(check_cols))
    return union_by_name(result_dfs)


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Add numeric suffixes to duplicate column names and cast null and calendar interval types to string for Parquet."""
    unique_names: dict[str, str] = {}
    for name in df.columns:
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate.lower() not in unique_names
        )
        unique_names[unique_name.lower()] = unique_name
    positional_df = df.toDF(*(f"_{index}" for index in range(len(unique_names))))
    unsupported_cols = (
        field.name
        for field in positional_df.schema
        if isinstance(field.dataType, NullType | CalendarIntervalType)
    )
    return positional_df.withColumns(
        {name: col(name).cast("string") for name in unsupported_cols}
    ).toDF(*unique_names.values())
