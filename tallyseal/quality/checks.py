"""Declarative data quality checks. A check passes when it has no violations."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from tallyseal.operators.combine import union_by_name
from tallyseal.sources.tables import TableProvider, create_literal_df


@dataclass(frozen=True)
class NotNull:
    """Not-null check. Each row where the column is null is a violation."""

    table: str
    column: str
    name = "not_null"

    @property
    def violation(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class Predicate:
    """Row-level check that fails each row where the SQL condition ``violation`` is true. A null result passes."""

    table: str
    column: str
    violation: str
    name: str = "predicate"


@dataclass(frozen=True)
class Unique:
    """Violated by each non-null value that occurs more than once."""

    table: str
    column: str
    name = "unique"


@dataclass(frozen=True)
class Relationship:
    """Referential integrity check. Each row whose non-null key is missing from the parent table is a violation.

    ``parent_column`` defaults to ``column``.
    """

    table: str
    column: str
    parent: str
    parent_column: str | None = None
    name = "relationships"


RowCheck = NotNull | Predicate
KeyCheck = Unique | Relationship
Check = RowCheck | KeyCheck


def find_violating_rows(
    df: DataFrame, conditions: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return each row once per condition it matches, with the condition's name in ``label_col``.

    All conditions are evaluated in a single scan, with their combined OR filter pushed down.
    """
    label_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    invalid_df = df.filter(
        " OR ".join(f"({condition})" for condition in conditions.values())
    )
    return invalid_df.selectExpr(
        "*", f"explode(array({label_exprs})) AS {label_col}"
    ).filter(f"{label_col} IS NOT NULL")


def find_duplicate_values(
    df: DataFrame, key_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return duplicated non-null keys with their ``row_count`` and ``version_count`` (distinct ``value_cols``)."""
    versions = df.filter(f"{key_col} IS NOT NULL").groupBy(key_col, *value_cols).count()
    counts = versions.groupBy(key_col).agg(
        expr("sum(count) AS row_count"), expr("count(*) AS version_count")
    )
    return counts.filter("row_count > 1")


def find_orphan_values(
    tables: TableProvider, checks: Sequence[Relationship]
) -> DataFrame:
    """Return each check's orphaned foreign keys as a ``missing_value`` string, with the child ``row_count``."""
    orphans = union_by_name(
        key_counts.filter("NOT in_parent").selectExpr(
            "check_no", "CAST(value AS STRING) AS missing_value", "row_count"
        )
        for key_counts in _count_key_values(tables, dict(enumerate(checks)))
    )
    labeled_orphans = orphans.join(
        broadcast(_checks_to_dataframe(orphans.sparkSession, checks)), "check_no"
    )
    return labeled_orphans.select(
        "table_name", "column_name", "missing_value", "row_count"
    )


def run_checks(tables: TableProvider, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``status``. A failed check does not stop the others."""
    row_checks, key_checks = defaultdict(dict), {}
    for check_no, check in enumerate(checks):
        if isinstance(check, RowCheck):
            row_checks[check.table][str(check_no)] = check.violation
        else:
            key_checks[check_no] = check

    is_unique_check = col("check_no").isin(
        [n for n, check in key_checks.items() if isinstance(check, Unique)]
    )
    duplicate_count = expr("if(row_count > 1, 1, 0)")
    orphan_count = expr("if(in_parent, 0, row_count)")
    key_failures = when(is_unique_check, duplicate_count).otherwise(orphan_count)
    failure_dfs = [
        find_violating_rows(tables[table], conditions, "_check").selectExpr(
            "int(_check) AS check_no", "1L AS failures"
        )
        for table, conditions in row_checks.items()
    ]
    failure_dfs += [
        df.select("check_no", key_failures.alias("failures"))
        for df in _count_key_values(tables, key_checks)
    ]

    counts = (
        union_by_name(failure_dfs)
        .groupBy("check_no")
        .agg(F.sum("failures").alias("failures"))
    )
    report = _checks_to_dataframe(counts.sparkSession, checks).join(
        broadcast(counts), "check_no", "left"
    )
    return (
        report.drop("check_no")
        .fillna(0)
        .selectExpr("*", "if(failures = 0, 'PASS', 'FAIL') AS status")
    )


def _checks_to_dataframe(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Return one metadata row per check. The check count also bounds the broadcast side of joins with this table."""
    rows = [
        (check_no, check.table, check.column, check.name)
        for check_no, check in enumerate(checks)
    ]
    return create_literal_df(
        spark,
        rows,
        "check_no int, table_name string, column_name string, check_name string",
    )


def _count_key_values(
    tables: TableProvider, checks: Mapping[int, KeyCheck]
) -> Iterator[DataFrame]:
    """Yield DataFrames with the ``row_count`` and ``in_parent`` flag for each ``check_no`` and non-null ``value``.

    Child and parent keys are unioned and aggregated instead of joined, so partial aggregation reduces a hot key to one
    row per task before the shuffle. Checks on columns of the same type share that shuffle, one scan per table and one
    DataFrame.
    """
    exprs_by_type = defaultdict(lambda: defaultdict(list))
    for check_no, check in checks.items():
        key_sources = [(check.table, check.column, False)]
        if isinstance(check, Relationship):
            key_sources.append(
                (check.parent, check.parent_column or check.column, True)
            )
        for table, column, is_parent in key_sources:
            key_expr = f"struct({check_no} AS check_no, {column} AS value, {is_parent} AS in_parent)"
            exprs_by_type[tables[check.table].schema[check.column].dataType][
                table
            ].append(key_expr)
    for exprs_by_table in exprs_by_type.values():
        yield (
            union_by_name(
                tables[table].selectExpr(f"inline(array({', '.join(exprs)}))")
                for table, exprs in exprs_by_table.items()
            )
            .filter("value IS NOT NULL")
            .groupBy("check_no", "value")
            .agg(
                expr("count_if(NOT in_parent) AS row_count"),
                expr("bool_or(in_parent) AS in_parent"),
            )
        )
