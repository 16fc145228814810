"""A Parquet table with incremental, partition-level updates."""

import json
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from tallyseal.sources.scratch import cached
from tallyseal.sources.storage import Storage
from tallyseal.sources.tables import append_parquet, create_empty_df

# Spark's placeholder for a null or empty partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class RewriteRecord(NamedTuple):
    """Metadata for the latest rewrite: the caller's ``label``, the ``partitions`` and whether the copy completed."""

    label: int | None
    partitions: list[str]
    copied: bool = False


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a date column, with each file sorted by ``sort_by``.

    Partitions are identified by their value as a string. The cost of an update is proportional to the affected
    partitions: the others are not listed, read or rewritten.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    sort_by: tuple[str, ...] = ()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Return an empty DataFrame if the table does not exist yet."""
        storage = Storage(self.spark)
        requested_paths = (
            [self.path]
            if partitions is None
            else [self._folder(name) for name in sorted(partitions)]
        )
        existing_paths = [path for path in requested_paths if storage.exists(path)]
        empty_df = create_empty_df(self.spark, self.schema)
        if not existing_paths:
            return empty_df
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*empty_df.columns)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``, collecting only one value per partition."""
        values = (
            rows.select(self.partition_by)
            .distinct()
            .selectExpr(f"string({self.partition_by})")
        )
        return {value or NULL_PARTITION for (value,) in values.collect()}

    def add_missing(self, rows: DataFrame) -> set[str]:
        """Append distinct rows not already in the table, using null-safe equality, and return the input's partitions.

        The operation is append-only and idempotent, so it is safe to retry after a failure.
        """
        with cached(rows.distinct()) as incoming:
            partitions = self.partitions_of(incoming)
            join_condition = expr(
                " AND ".join(f"offered.{name} <=> held.{name}" for name in rows.columns)
            )
            new_rows = incoming.alias("offered").join(
                self.read(partitions).alias("held"), join_condition, "left_anti"
            )
            append_parquet(self._writer(new_rows), self.path)
        return partitions

    def rewrite(
        self, rows: DataFrame, partitions: Collection[str], label: int | None = None
    ) -> None:
        """Overwrite partitions with rows derived from them, without losing data if interrupted.

        Rows are staged before being copied into the table. Call :meth:`recover` before reading for the next update.
        """
        rows.write.mode("overwrite").parquet(self._pending)
        self._record(RewriteRecord(label, sorted(partitions)))
        self.recover()

    def recover(self) -> RewriteRecord | None:
        """Complete the latest :meth:`rewrite` if it was interrupted. Return its record, or None if there is none."""
        record_json = Storage(self.spark).read_note(f"{self._pending}.json")
        last_rewrite = RewriteRecord(**json.loads(record_json)) if record_json else None
        if last_rewrite and not last_rewrite.copied:
            self.replace(
                self.spark.read.schema(self.schema).parquet(self._pending),
                last_rewrite.partitions,
            )
            self._record(last_rewrite := last_rewrite._replace(copied=True))
        return last_rewrite

    def replace(self, rows: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others listed in ``partitions``.

        This is not atomic: a failed commit can leave partitions incomplete, so ``rows`` must be available for a retry.
        """
        storage = Storage(self.spark)
        old_files = {
            name: next(storage.children(self._folder(name)), None)
            for name in partitions
        }
        self._writer(rows).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        # Dynamic partition overwrite skips partitions that no longer have any rows, leaving their stale files behind.
        for name, old_file in old_files.items():
            if old_file and storage.exists(old_file.path):
                empty_df = create_empty_df(self.spark, self.schema).drop(
                    self.partition_by
                )
                empty_df.write.mode("overwrite").parquet(self._folder(name))

    @property
    def _pending(self) -> str:
        return f"{self.path}.pending"

    def _record(self, rewrite: RewriteRecord) -> None:
        Storage(self.spark).write_note(
            f"{self._pending}.json", json.dumps(rewrite._asdict())
        )

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition_by}={partition}"

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer that rebalances small partitions into one file each and splits large ones across tasks."""
        rebalanced = rows.hint("rebalance", self.partition_by).sortWithinPartitions(
            self.partition_by, *self.sort_by
        )
        return rebalanced.write.partitionBy(self.partition_by)
