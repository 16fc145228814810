from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyseal.llm import routing
from tallyseal.llm.packets import pack, unpack
from tallyseal.llm.routing import MESSAGE_SCHEMA, RecordCodec, ShardRouter
from tallyseal.llm.tasks import map_batches
from tallyseal.sources.scratch import stored

RECORDS_PER_SHARD = 500


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(-(2**63), 2**63 - 1)),
        min_size=1,
        max_size=3,
    )
)
def test_pack_unpack_round_trip(arrays):
    (unpacked,) = unpack(
        pa.array([pack(*(np.array(values, np.int64) for values in arrays))])
    )
    assert [values.tolist() for values in unpacked] == arrays


@pytest.mark.parametrize(("shards", "shuffles"), [(5, 1), (23, 2), (125, 3)])
def test_routes_records_to_shards_with_linear_packet_count(
    spark, monkeypatch, shards, shuffles
):
    router = ShardRouter(
        RecordCodec(lambda records: records[0], list, np.array), shards, fan_out=5
    )
    packet_counts = []

    def send_records(batches):
        for sender_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            yield router.send(
                sender_id * RECORDS_PER_SHARD + np.arange(RECORDS_PER_SHARD)[None]
            )

    def map_and_count(*args):
        packet_counts.append((packets_df := stored(map_batches(*args))).count())
        return packets_df

    monkeypatch.setattr(routing, "map_batches", map_and_count)
    out = router.delivered(
        map_and_count(
            spark.range(shards, numPartitions=25), send_records, MESSAGE_SCHEMA
        )
    ).toArrow()

    shard_packets = zip(out["shard"].to_pylist(), unpack(out["packet"]), strict=True)
    actual = Counter(
        (shard, key) for shard, (keys,) in shard_packets for key in keys.tolist()
    )
    assert actual == Counter(
        (key % shards, key) for key in range(shards * RECORDS_PER_SHARD)
    )
    assert len(packet_counts) == shuffles and max(packet_counts) <= 5 * (shards + 2)
