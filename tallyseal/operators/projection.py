"""Projection helper that evaluates an expensive column only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for downstream filters on it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would repeat work such as
    string parsing for every predicate. Filters on a generator's output are not pushed down, so this wraps the
    expression in a single-row generator.
    """
    return df.withColumn(name, explode_outer(array(expr)))
