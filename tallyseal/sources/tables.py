"""Access Parquet tables by name and create small DataFrames from literals."""

import json
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from tallyseal.sources.schemas import SCHEMAS


class TableProvider(Protocol):
    """An interface for looking up DataFrames by name, such as a :class:`TableFolder` or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table as ``<name>.parquet``, either a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            return self.undeclared(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def undeclared(self, name: str) -> DataFrame:
        """Read a table with caller-defined columns, inferring the schema from its Parquet files."""
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite a table, including all of its partitions."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), partitionBy=partition_by)


def append_parquet(writer: DataFrameWriter, path: str) -> None:
    """Append to a table without publishing uncommitted files left by a killed run.

    By default, all jobs share one staging directory per table, and a job commit publishes everything in it.
    """
    unique_attempt_options = {
        "mapreduce.job.application.attempt.id": secrets.randbits(31)
    }
    writer.options(**unique_attempt_options).parquet(path, mode="append")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a literal.

    Unlike ``createDataFrame``, this starts no Python worker, and the optimizer knows how small the table is.
    """
    field_names = StructType.fromDDL(schema).fieldNames()
    rows_json = json.dumps([dict(zip(field_names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return create_literal_df(spark, [], schema).limit(0)
