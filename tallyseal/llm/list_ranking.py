"""Distributed list ranking by repeated contraction and expansion.

An arc is a directed edge from ``tail`` to ``head``; its predecessor is the arc whose head equals its tail. Each round
partitions the arcs into groups of bounded size. A group ranks its local chains and contracts each to a single arc.
The first round uses the caller's grouping. Later rounds partition by the minimum hash of an arc's two endpoints, with
a new seed per round, which co-locates a third of all adjacent pairs regardless of list order. The total cost is
therefore about three times that of the second round. Expansion then walks the rounds in reverse, adding each chain's
offset to the local ranks of its arcs.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, pmod, xxhash64

from tallyseal.llm.tasks import map_groups
from tallyseal.sources.scratch import stored

GROUP_ARCS = 1 << 14


def prefix_sums(
    arcs: DataFrame, weights: Sequence[str], group_arcs: int = GROUP_ARCS
) -> DataFrame:
    """Return each arc's ``head`` and the inclusive prefix sum of each ``weights`` column along its list.

    ``tail`` and ``head`` must be binary columns with unique values, and the lists must be acyclic. Weights are
    integers; a column of ones yields the arcs' positions. The ``group`` column partitions the first round. It should
    have about ``group_arcs`` arcs per value and co-locate adjacent arcs. Every round is materialized.
    """
    rounds = [_contract_chains(arcs, weights)]
    num_groups = None
    while num_groups != 1:
        chains = (
            rounds[-1].filter("is_last").selectExpr("chain AS tail", "head", *weights)
        )
        num_groups = max(math.ceil(chains.count() / group_arcs), 1)
        min_hash = least(
            *(xxhash64(lit(len(rounds)), endpoint) for endpoint in ("tail", "head"))
        )
        rounds.append(
            _contract_chains(
                chains.withColumn("group", pmod(min_hash, lit(num_groups))), weights
            )
        )

    ranked = rounds.pop()
    while rounds:
        offsets = ranked.selectExpr(
            "tail AS chain",
            *(f"{name} - own_{name} AS before_{name}" for name in weights),
        )
        sums = {name: col(name) + col(f"before_{name}") for name in weights}
        ranked = stored(
            rounds.pop()
            .join(offsets, "chain")
            .withColumns(sums)
            .select(*ranked.columns)
        )
    return ranked.select("head", *weights)


def _contract_chains(arcs: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Return each arc with its own weights, its chain-local prefix sums, its ``chain``'s tail and ``is_last``."""

    def rank_chains(_group: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        batch = pa.concat_batches(list(batches))
        predecessors = (
            pc.index_in(batch["tail"], batch["head"]).fill_null(-1).to_numpy()
        )
        starts, sums = _pointer_jump(
            predecessors,
            np.array([batch[name].to_numpy() for name in weights], np.int64),
        )
        yield {
            "tail": batch["tail"],
            "head": batch["head"],
            "chain": batch["tail"].take(starts),
            "is_last": ~np.isin(np.arange(len(batch)), predecessors),
            **{f"own_{name}": batch[name] for name in weights},
            **dict(zip(weights, sums, strict=True)),
        }

    weight_fields = ", ".join(f"own_{name} bigint, {name} bigint" for name in weights)
    schema = f"tail binary, head binary, chain binary, is_last boolean, {weight_fields}"
    return stored(
        map_groups(
            arcs.select("group", "tail", "head", *weights),
            ["group"],
            rank_chains,
            schema,
        )
    )


def _pointer_jump(
    before: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each arc's chain start and prefix sums by pointer jumping.

    ``before`` holds the index of each arc's predecessor, or -1 for the first arc of a chain.
    """
    before, starts = before.copy(), np.arange(len(before))
    while len(active := np.flatnonzero(before >= 0)):
        predecessors = before[active]
        sums[:, active] += sums[:, predecessors]
        starts[active], before[active] = starts[predecessors], before[predecessors]
    return starts, sums
