"""Multi-stage routing of records to shards, so the packet count scales with the data, not with senders times shards.

A sender emits at most ``fan_out`` packets, each for a range of shards. While a range spans more than one shard, a
relay merges the incoming packets and repartitions them into narrower ranges. A range has as many relays as shards, so
each handles about one shard's worth of records. By default, up to 256 shards need one shuffle, 65,536 need two, and
16 million need three.

Records are stored in 64-bit integer arrays of shape (fields, records). A record's route depends only on its values
and its source partition, so routing is deterministic across task retries.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyseal.llm.arrays import indices_by_key, find_runs
from tallyseal.llm.packets import PACKET_TYPE, pack, unpack
from tallyseal.llm.tasks import map_batches, map_groups
from tallyseal.operators.combine import union_by_name

MESSAGE_SCHEMA = f"shard int, packet {PACKET_TYPE}"
FAN_OUT = 256

_RECORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class RecordCodec:
    """Partitioning and serialization functions for one record type.

    ``homes`` returns a non-negative partition key per record; the key modulo the shard count is the record's shard.
    ``encoded`` returns the arrays of a packet and may reorder records or aggregate duplicates. ``decoded`` converts
    those arrays back to records.
    """

    homes: Callable[[np.ndarray], np.ndarray]
    encoded: Callable[[np.ndarray], Iterable[np.ndarray]]
    decoded: Callable[[list[np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class ShardRouter:
    """Routes records of one type to their destination shards."""

    cargo: RecordCodec
    shards: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("a sender must be allowed at least two packets")

    def send(self, records: np.ndarray) -> dict:
        """Partition records into messages for the first shuffle. Must run inside a task."""
        return self._dealt(records, self._spans[0], TaskContext.get().partitionId())

    def delivered(self, messages: DataFrame) -> DataFrame:
        """Relay messages until each record is addressed to its final shard. Negative addresses pass through."""
        for span in self._spans[1:]:
            messages = map_messages_by_address(messages, partial(self._relayed, span))
        return messages

    def received(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Decode messages inside a task, yielding about a million records at a time."""
        buffer, size = [], 0
        for arrays in (
            arrays for batch in batches for arrays in unpack(batch["packet"])
        ):
            buffer.append(self.cargo.decoded(arrays))
            if (size := size + buffer[-1].shape[1]) >= _RECORDS_PER_BATCH:
                merged, buffer, size = np.hstack(buffer), [], 0
                yield merged
        if buffer:
            yield np.hstack(buffer)

    @cached_property
    def _spans(self) -> list[int]:
        """The number of shards that one packet covers at each shuffle stage."""
        hops = next(hops for hops in count(1) if self.fan_out**hops >= self.shards)
        branches = next(
            branches for branches in count(1) if branches**hops >= self.shards
        )
        return [branches**remaining_hops for remaining_hops in reversed(range(hops))]

    def _relayed(
        self, span: int, address: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[dict]:
        return (
            self._dealt(records, span, address) for records in self.received(batches)
        )

    def _dealt(self, records: np.ndarray, span: int, sender: int) -> dict:
        ranges = indices_by_key(self.cargo.homes(records) % self.shards // span)
        # Row-major layout keeps a record's fields contiguous, so it is fetched in one memory access.
        rows = np.column_stack(records)
        chunks = (
            (range_id * span + sender % span, rows.take(indices, axis=0).T.copy())
            for range_id, indices in ranges
        )
        return packets_to_messages(
            {address: pack(*self.cargo.encoded(chunk)) for address, chunk in chunks}
        )


def packets_to_messages(packets: dict[int, list[bytes]]) -> dict:
    return {"shard": list(packets), "packet": list(packets.values())}


def map_messages_by_address(
    messages: DataFrame,
    compute: Callable[[int, Iterable[pa.RecordBatch]], Iterable[dict]],
) -> DataFrame:
    """Apply ``compute`` to the messages for each non-negative address. Negative addresses pass through unchanged.

    Spark may split an address with many messages across several tasks.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        runs = (
            (batch["shard"][start].as_py(), batch.slice(start, length))
            for batch in batches
            for start, length in zip(*find_runs(batch["shard"].to_numpy()), strict=True)
        )
        for address, group in groupby(runs, itemgetter(0)):
            chunks = map(itemgetter(1), group)
            yield from (
                (chunk.to_pydict() for chunk in chunks)
                if address < 0
                else compute(address, chunks)
            )

    return map_batches(
        messages.hint("rebalance", "shard").sortWithinPartitions("shard"),
        process_partition,
        MESSAGE_SCHEMA,
    )


def map_shards(
    rows: DataFrame,
    shards: int,
    compute: Callable[..., Iterable[dict]],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``compute`` to all rows of each ``shard`` in ``range(shards)``, including empty shards."""

    def process_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        return compute(shard, (batch.drop_null() for batch in batches))

    all_shards_df = rows.sparkSession.range(shards, numPartitions=1).selectExpr(
        "int(id) AS shard"
    )
    return map_groups(
        union_by_name([rows, all_shards_df]), ["shard"], process_shard, schema
    )


def write_shards(
    rows: DataFrame, shards: int, write: Callable[[int, Iterator[pa.RecordBatch]], None]
) -> None:
    """Run ``write`` on each shard via :func:`map_shards` to produce one file per shard."""

    def write_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        write(shard, batches)
        yield {"shard": [shard]}

    map_shards(rows, shards, write_shard, "shard int").write.save(
        format="noop", mode="append"
    )
