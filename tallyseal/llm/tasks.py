"""Helpers for running vectorized Python functions on text in Spark tasks, in slices of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyseal.llm.arrays import find_runs
from tallyseal.llm.columns import sanitize_text
from tallyseal.sources.task_files import distribute_library

# Processing a slice uses about 20 times its size in memory. A single text over this limit is still processed whole.
SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 128


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices covering ``texts``, each at most ``slice_bytes`` excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    for start, length in zip(*find_runs(end_offsets // slice_bytes), strict=True):
        yield slice(start, start + length)
    # Workers are reused in later stages, and Arrow's pool would otherwise retain the unused memory.
    pa.default_memory_pool().release_unused()


def per_text(
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute`` to slices of the ``text`` column as an Arrow UDF with the DDL type ``return_type``."""
    distribute_library(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            compute(texts[span]).cast(arrow_type)
            for texts in batches
            for span in iter_text_slices(texts, slice_bytes)
        )

    # Marking the UDF nondeterministic stops the optimizer from re-evaluating it for a downstream filter or generator.
    return arrow_udf(process_texts, spark_type).asNondeterministic()(sanitize_text())


def per_text_with(
    extra_col: Column,
    compute: Callable[[pa.Array, pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Like :func:`per_text`, but also pass the values of ``extra_col`` to ``compute``."""
    distribute_library(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, extra_values in batches:
            yield from (
                compute(texts[span], extra_values[span]).cast(arrow_type)
                for span in iter_text_slices(texts)
            )

    return arrow_udf(process_texts, spark_type).asNondeterministic()(
        sanitize_text(), extra_col
    )


def map_slices(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute``, which yields dicts of columns, to slices of a DataFrame with a ``text`` column."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, slice_bytes):
            yield from compute(batch)

    return map_batches(rows.withColumn("text", sanitize_text()), process_slices, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[span]
        for batch in batches
        for span in iter_text_slices(batch["text"], slice_bytes)
    )


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``compute``, which yields dicts of columns, to the Arrow batches of each partition."""
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in compute(batches)
        )

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    compute: Callable[..., Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but per group: ``compute`` receives the grouping key values, then the batches."""
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(*(value.as_py() for value in key), batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection, which Spark needs before it removes the shuffle files of finished jobs."""
    # Spark's listeners keep a reference to the last query, and so to its shuffles, until another query runs.
    spark.range(1, numPartitions=1).collect()
    spark._jvm.System.gc()


def _prepare_arrow_schema(rows: DataFrame, schema: str) -> pa.Schema:
    distribute_library(rows.sparkSession)
    return to_arrow_schema(DataType.fromDDL(schema))
