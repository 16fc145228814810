"""Shared streaming infrastructure: a file source, checkpointing and exactly-once micro-batch merges."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyseal.operators.combine import union_by_name
from tallyseal.sources.partitioned import PartitionedTable
from tallyseal.sources.schemas import SCHEMAS
from tallyseal.sources.scratch import cached


class StreamJob(ABC):
    """A job that streams Parquet files from ``<input_dir>/<feed>`` and stores tables and checkpoints in ``folder``."""

    feeds: tuple[str, ...] = ("usage_events",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of rows tagged with their ``feed``. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the latest published result."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        max_batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint and run until caught up, or indefinitely at an ``interval`` such as ``"1 hour"``.

        ``max_batch_bytes`` splits a backlog into multiple micro-batches.
        """
        # By default, Spark ignores files more than a week older than the newest file.
        options = {"maxFileAge": "36500d"} | (
            {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
        )

        def read_feed_stream(feed: str) -> DataFrame:
            feed_df = (
                self.spark.readStream.schema(SCHEMAS[feed])
                .options(**options)
                .parquet(f"{input_dir}/{feed}")
            )
            return feed_df.selectExpr("*", f"'{feed}' AS feed")

        stream = union_by_name(read_feed_stream(feed) for feed in self.feeds)
        writer = stream.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def _table(
        self, name: str, schema: str, partition_by: str, *sort_by: str
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}.parquet", schema, partition_by, sort_by
        )


def merge_batch_idempotently(
    table: PartitionedTable,
    batch_id: int,
    changes: DataFrame,
    merge_rows: Callable[[DataFrame], DataFrame],
    get_affected_partitions: Callable[[DataFrame], set[str]] | None = None,
) -> list[str]:
    """Merge a micro-batch's changes into a table exactly once and return the affected partitions.

    ``merge_rows`` takes the union of those partitions' existing rows and the changes, and returns their new contents.
    Pass ``get_affected_partitions`` if the changes affect partitions beyond their own.

    Applying a batch twice would double-count it, so the merged rows are staged and tagged with the batch ID before
    being copied into the table. If a staged batch is replayed after a failure, only the copy is retried.
    """
    if (last_rewrite := table.recover()) and last_rewrite.label == batch_id:
        return last_rewrite.partitions
    with cached(changes):
        partitions = sorted((get_affected_partitions or table.partitions_of)(changes))
        table.rewrite(
            merge_rows(table.read(partitions).unionByName(changes)),
            partitions,
            batch_id,
        )
    return partitions
