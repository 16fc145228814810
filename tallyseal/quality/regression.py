"""Regression tests that compare a model's output with expected rows before it replaces the current version.

Tests are defined in a TOML file, with paths relative to that file's directory::

    [[test]]
    name = "refunds_are_netted"
    model = "fct_subscription_revenue"     a built-in or project model
    changed = "changed/revenue.sql"        candidate query; if omitted, the current model is tested
    money = ["net_amount"]                 columns rounded to cents before comparison
    given.subscriptions = "charges.csv"    mock rows for a table; other tables come from the inputs
    given.refunds = [{ subscription_id = 1, period_month = 2026-01-01, refund_amount = 4.5 }]
    expect = [{ subscription_id = 1, net_amount = 19.5 }]

Rows can be inline, in a CSV file with a header, or in a Parquet table. Omitted values are null. Instead of ``expect``,
use ``unchanged = ["user_id", ...]`` to assert that those columns match the current model's output.

Only the expected columns are compared. The comparison ignores row order, counts duplicates, and is null-safe.
"""

import csv
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, rint
from pyspark.sql.types import StructType

from tallyseal.errors import DefinitionError
from tallyseal.operators.sql_query import SqlQuery
from tallyseal.session import run_concurrently
from tallyseal.sources.schemas import FEEDS, SCHEMAS
from tallyseal.sources.tables import (
    TableFolder,
    TableProvider,
    create_empty_df,
    create_literal_df,
)
from tallyseal.warehouse.models import Models
from tallyseal.warehouse.own_models import validate_identifier

# Inline records, or the path to a Parquet table of any size.
Rows = Sequence[Mapping[str, object]] | str


@dataclass(frozen=True)
class ModelTest:
    """A model regression test. See the module docstring for a description of the fields."""

    name: str
    model: str
    changed: SqlQuery | None = None
    given: Mapping[str, Rows] = field(default_factory=dict)
    expect: Rows | None = None
    unchanged: Sequence[str] = ()
    money: Sequence[str] = ()

    def __post_init__(self) -> None:
        validate_identifier("test", self.name)
        if (self.expect is None) != bool(self.unchanged):
            raise DefinitionError(
                f"test {self.name} needs either rows to expect or columns that are unchanged"
            )


def load_model_tests(path: str | Path) -> list[ModelTest]:
    """Load tests from a TOML file on the submitting machine. Executors only need access to its Parquet tables."""
    base_dir = Path(path).resolve().parent

    def resolve_rows(source: Rows) -> Rows:
        if not isinstance(source, str) or ":" in source:
            return source
        if not source.endswith(".csv"):
            return f"file:{base_dir / source}"
        with open(base_dir / source, newline="", encoding="utf-8") as file:
            return [
                {name: value or None for name, value in record.items()}
                for record in csv.DictReader(file)
            ]

    def build_test(
        changed: str | None = None,
        given: Mapping | None = None,
        expect: Rows | None = None,
        **kwargs,
    ) -> ModelTest:
        tables = {name: resolve_rows(source) for name, source in (given or {}).items()}
        query = SqlQuery.read(base_dir / changed) if changed else None
        return ModelTest(
            changed=query,
            given=tables,
            expect=expect and resolve_rows(expect),
            **kwargs,
        )

    try:
        return [
            build_test(**config)
            for config in tomllib.loads(Path(path).read_text("utf-8"))["test"]
        ]
    except (KeyError, TypeError, tomllib.TOMLDecodeError) as error:
        raise DefinitionError(f"{path}: {error!r}") from error


def run_model_tests(
    current_models: Models, tests: Sequence[ModelTest], output_dir: str
) -> dict[str, DataFrame]:
    """Run the tests and return their :func:`diff_rows` results keyed by test name. A test passes if its diff is empty.

    Each test writes ``expected`` and ``differences`` tables to its own folder under ``output_dir``, and the comparison
    reads ``expected`` back from there. Nothing else is written, and ``current_models`` and session views are unchanged.
    """
    names = [test.name for test in tests]
    if len(set(names)) < len(names):
        raise DefinitionError("two tests have the same name")

    def run_test(test: ModelTest) -> DataFrame:
        output = TableFolder(current_models.spark, f"{output_dir}/{test.name}")
        expected, actual = _build_expected_and_actual(current_models, test)
        output.write("expected", expected)
        output.write("differences", diff_rows(output["expected"], actual, test.money))
        return output["differences"]

    return dict(
        zip(
            names,
            run_concurrently(
                current_models.spark, [partial(run_test, test) for test in tests]
            ),
            strict=True,
        )
    )


def diff_rows(
    expected: DataFrame, actual: DataFrame, money: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows whose ``expected_copies`` and ``actual_copies`` differ, using ``expected``'s columns.

    The two sides are unioned and aggregated instead of joined, so partial aggregation reduces a heavily duplicated row
    to one per task before the single shuffle.
    """
    quoted_cols = {name: col(f"`{name}`") for name in expected.columns}
    value_cols = [
        (rint(column * 100) / 100 if name in money else column).alias(name)
        for name, column in quoted_cols.items()
    ]
    combined_df = expected.select(*value_cols, lit(True).alias("_expected")).union(
        actual.select(*value_cols, lit(False))
    )
    count_exprs = expr("count_if(_expected) AS expected_copies"), expr(
        "count_if(NOT _expected) AS actual_copies"
    )
    return (
        combined_df.groupBy(*quoted_cols.values())
        .agg(*count_exprs)
        .filter("expected_copies != actual_copies")
    )


def no_inputs(spark: SparkSession) -> TableProvider:
    """Return an empty DataFrame for each feed, for tests that supply all of their input rows."""
    return {feed: create_empty_df(spark, SCHEMAS[feed]) for feed in FEEDS}


def _build_expected_and_actual(
    current_models: Models, test: ModelTest
) -> tuple[DataFrame, DataFrame]:
    """Return the expected rows and the output of the model under test, with the ``given`` tables mocked."""
    spark = current_models.spark
    models = replace(current_models)
    schema_models = replace(current_models, inputs=no_inputs(current_models.spark))
    required_tables = [
        *test.given,
        *([] if test.changed and not test.unchanged else [test.model]),
    ]
    if unknown := [name for name in required_tables if name not in models]:
        raise DefinitionError(
            f"test {test.name}: there is no table or model {', '.join(unknown)}"
        )

    for name, rows in test.given.items():
        models[name] = (
            schema_models[name]
            .limit(0)
            .unionByName(
                _create_typed_dataframe(spark, rows, schema_models[name].schema, test),
                True,
            )
        )
    actual = test.changed.over(spark, models) if test.changed else models[test.model]
    if test.unchanged:
        _require_columns(test.unchanged, schema_models[test.model].schema, test)
        expected = models[test.model].select(*test.unchanged)
    else:
        expected = _create_typed_dataframe(
            spark,
            test.expect,
            (
                schema_models[test.model] if test.model in schema_models else actual
            ).schema,
            test,
        )
    _require_columns(expected.columns, actual.schema, test)
    _require_columns(test.money, expected.schema, test)
    return expected, actual


def _create_typed_dataframe(
    spark: SparkSession, rows: Rows, schema: StructType, test: ModelTest
) -> DataFrame:
    """Create a DataFrame of the columns in ``rows``, cast to ``schema``'s types. Empty records use the full schema."""
    if isinstance(rows, str):
        df = spark.read.parquet(rows)
    else:
        names = (
            list(dict.fromkeys(name for record in rows for name in record))
            or schema.names
        )
        string_rows = [
            [None if record.get(name) is None else str(record[name]) for name in names]
            for record in rows
        ]
        df = create_literal_df(
            spark, string_rows, ", ".join(f"`{name}` string" for name in names)
        )
    _require_columns(df.columns, schema, test)
    return df.select(
        *(col(f"`{name}`").cast(schema[name].dataType) for name in df.columns)
    )


def _require_columns(
    columns: Sequence[str], schema: StructType, test: ModelTest
) -> None:
    if missing := [name for name in columns if name not in schema.names]:
        raise DefinitionError(
            f"test {test.name}: {', '.join(missing)} is not among {', '.join(schema.names)}"
        )
