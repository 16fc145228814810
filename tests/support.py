"""Test helpers for building small tables and comparing actual and expected results."""

import math
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyseal.sources.schemas import SCHEMAS
from tallyseal.sources.tables import create_literal_df

LOADED_AT = "2026-01-01 00:00:00"

NO_SKEW_MITIGATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def table(spark, schema, *rows):
    """Create a DataFrame from rows, using a DDL string or a known table name as the schema.

    Pass dates as strings. Omitted trailing values default to null, except `loaded_at`, which defaults to `LOADED_AT`.
    """
    ddl = SCHEMAS.get(schema, schema)
    column_names = StructType.fromDDL(ddl).fieldNames()
    defaults = [LOADED_AT if name == "loaded_at" else None for name in column_names]
    return create_literal_df(
        spark, [(*row, *defaults[len(row) :]) for row in rows], ddl
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, converting dates and timestamps to strings."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        (tuple(str(v) if isinstance(v, date) else v for v in row) for row in rows),
        key=_nulls_first_key,
    )


def write_tables(data_dir: Path, tables) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(parquet_glob)).create_view(path.stem)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_doubles_last_key),
        sorted(expected, key=_doubles_last_key),
        strict=True,
    ):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_shuffle_stats(df):
    """Run the query and return the set of column names and the row count of each shuffle. AQE must be disabled."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffle_stats = []
    while stack:
        node = stack.pop()
        stack += _scala_seq_to_list(node.children())
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffle_stats.append(
                (
                    {column.name() for column in _scala_seq_to_list(node.output())},
                    row_count,
                )
            )
    return shuffle_stats


def count_rows_per_partition(df):
    """Return the row count of each non-empty partition."""
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _scala_seq_to_list(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def _doubles_last_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]
