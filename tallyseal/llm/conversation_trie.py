"""Build a prefix trie of conversations and compute the tokens saved by prefix sharing in each subtree.

Subtree aggregates are computed with an Euler tour. Each node has an entry arc and an exit arc that enclose the arcs of
its children. After distributed list ranking of the tour, a subtree's total is the prefix sum at its exit minus the
prefix sum at its entry. The number of steps is therefore independent of the trie's depth, and no single task has to
hold a whole long conversation or all the children of one node.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    lag,
    lit,
    max_by,
    pmod,
    shiftright,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tallyseal.llm.columns import sanitize_text
from tallyseal.llm.list_ranking import GROUP_ARCS, prefix_sums
from tallyseal.llm.tasks import map_batches
from tallyseal.llm.turn_prefixes import ROOT_PREFIX, turn_digest, compute_turn_prefixes
from tallyseal.operators.combine import union_by_name
from tallyseal.operators.skew import salted_lookup
from tallyseal.sources.scratch import stored

# Sentinel tail key for the root's entry arc.
_START = b""

# IDs that differ only in this many low bits are concatenated into the same chunk of an ID list.
_PIECE_BITS = 12
_DIGEST_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class ConversationTrie:
    """A conversation prefix trie. ``endings`` maps each ``conv_id`` to its terminal ``node``. ``nodes`` has a row per ``node``:

    - ``conv_id`` (the minimum over its ``n_convs`` conversations) and ``depth``, which together are also a unique key.
    - ``parent`` and ``parent_conv_id`` (both null for the root), and ``n_children``.
    - ``n_leaves`` and ``saved_tokens``, summed over its subtree, including the node itself. A node saves
      ``n_convs - 1`` times the word count of its last turn, with words split on ASCII whitespace.
    - ``tour_enter`` and ``tour_exit``, its Euler tour positions, which enclose exactly those of its descendants.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with their last turn's ``role`` and ``text``, looked up in the trie's source ``turns``."""
        turn_texts = turns.select(
            col("conv_id").cast("long"),
            turn_digest().alias("digest"),
            *(sanitize_text(name).alias(name) for name in ("role", "text")),
        )
        join_keys = ["conv_id", "digest"]
        return salted_lookup(
            self.nodes, turn_texts.dropDuplicates(join_keys), join_keys, ["node"]
        )

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated IDs that end at each node.

        Each digest must be computed in a single task, so ID chunks are built in parallel and streamed through that task.
        """
        id_chunks = self.endings.groupBy(
            "node", shiftright("conv_id", _PIECE_BITS).alias("place")
        ).agg(
            expr(
                "binary(array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',')) AS ids"
            )
        )
        sorted_chunks = id_chunks.repartition("node").sortWithinPartitions(
            "node", "place"
        )
        digests = map_batches(
            sorted_chunks, _digests, "node binary, ends_sha256 string"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    group_arcs: int = GROUP_ARCS,
) -> ConversationTrie:
    """Build the prefix trie of ``turns`` (conv_id, turn, role, text). The input is scanned several times.

    Each node is a distinct prefix of turns, and its members are the conversations that start with that prefix. The root
    is the empty prefix. ``conversations`` can supply additional IDs with no turns, which end at the root.

    Turns are ordered by ``turn`` (any orderable type, nulls first), with ties broken by role and text. A null role or
    text is treated as empty, duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped. Texts
    of any length are hashed in full, in linear time. Other columns are not read. With no conversations, the trie is
    empty and has no root. ``group_arcs`` is the approximate maximum number of arcs a task ranks at once, and affects
    only the order of siblings in the tour.
    """
    conv_id = col("conv_id").cast("long")
    turns = turns.select(conv_id, "turn", "role", "text").filter("conv_id IS NOT NULL")
    prefixes = stored(compute_turn_prefixes(turns))
    conv_ids = union_by_name(
        df.select(conv_id) for df in (prefixes, conversations) if df is not None
    )
    root_visits = (
        conv_ids.dropna()
        .distinct()
        .withColumns({"node": lit(ROOT_PREFIX), "depth": lit(0), "n_words": lit(0)})
    )
    visits = union_by_name([prefixes, root_visits])

    member_aggs = F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    nodes = stored(
        visits.groupBy("node", "parent", "depth", "digest", "n_words").agg(*member_aggs)
    )
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    nodes_with_parents = salted_lookup(nodes, parents, ["parent"], ["node"]).drop(
        "n_words"
    )
    endings = visits.groupBy("conv_id").agg(max_by("node", "depth").alias("node"))
    return ConversationTrie(
        stored(nodes_with_parents.join(_subtree_totals(nodes, group_arcs), "node")),
        endings,
    )


def _subtree_totals(nodes: DataFrame, group_arcs: int) -> DataFrame:
    arcs = stored(_euler_tour(nodes, group_arcs))
    ranked_arcs = prefix_sums(arcs, ["steps", "leaves", "saved"], group_arcs)
    # Weights are non-negative, so the larger of a node's two prefix sums belongs to its exit arc.
    return (
        union_by_name([ranked_arcs, arcs.select("head", "n_children").dropna()])
        .groupBy(substring("head", 1, len(ROOT_PREFIX)).alias("node"))
        .agg(
            F.max("n_children").alias("n_children"),
            expr("max(leaves) - min(leaves) AS n_leaves"),
            expr("max(saved) - min(saved) AS saved_tokens"),
            F.min("steps").alias("tour_enter"),
            F.max("steps").alias("tour_exit"),
        )
    )


def _euler_tour(nodes: DataFrame, group_arcs: int) -> DataFrame:
    """Build each node's entry and exit arcs. The entry arc follows the previous sibling's exit, or else the parent's entry.
    The exit arc follows the last child's exit, or else the node's own entry, and carries the node's weights.

    Nodes on a path segment with the same minimum ``conv_id`` share a ``group``, and siblings are ordered by group.
    Siblings are linked within each group first, so only each group's first and last need linking across groups.
    """
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(math.ceil(2 * nodes.count() / group_arcs), n_partitions)
    depth_bucket = floor(col("depth") / max(group_arcs // 16, 1))
    grouped = nodes.withColumn(
        "group", pmod(xxhash64("conv_id", depth_bucket), lit(n_groups))
    )

    group_window = Window.partitionBy("parent", "group")
    sibling_links = grouped.select(
        "parent",
        "node",
        "group",
        lag("node").over(group_window.orderBy("node")).alias("before"),
        F.max("node").over(group_window).alias("last"),
        count("*").over(group_window).alias("siblings"),
    )
    # Treat a node's exit as an extra group that sorts after all of its children.
    exits = grouped.selectExpr(
        "node AS parent", "node", "group", "(n_convs - 1) * n_words AS saved"
    )
    is_exit = col("node") == col("parent")
    parent_window = Window.partitionBy("parent")
    group_links = union_by_name(
        [sibling_links.filter("before IS NULL"), exits]
    ).withColumns(
        {
            "before": lag("last").over(parent_window.orderBy(is_exit, "group")),
            "n_children": when(
                is_exit, zeroifnull(F.sum("siblings").over(parent_window))
            ),
        }
    )
    return union_by_name(
        [group_links, sibling_links.filter("before IS NOT NULL")]
    ).select(
        coalesce(_exit_key("before"), _entry_key("parent"), lit(_START)).alias("tail"),
        when(is_exit, _exit_key("node")).otherwise(_entry_key("node")).alias("head"),
        "group",
        "n_children",
        lit(1).cast("long").alias("steps"),
        expr("bigint(n_children <=> 0) AS leaves"),
        zeroifnull("saved").alias("saved"),
    )


def _entry_key(node_col: str) -> Column:
    return concat(node_col, lit(b"("))


def _exit_key(node_col: str) -> Column:
    return concat(node_col, lit(b")"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def hash_chunks(chunks: Iterator[dict]) -> str:
        digest = hashlib.sha256(next(chunks)["ids"])
        for chunk in chunks:
            digest.update(b"," + chunk["ids"])
        return digest.hexdigest()

    chunks_by_node = groupby(
        (chunk for batch in batches for chunk in batch.to_pylist()), itemgetter("node")
    )
    node_digests = ((node, hash_chunks(chunks)) for node, chunks in chunks_by_node)
    while digests := dict(islice(node_digests, _DIGEST_BATCH_SIZE)):
        yield {"node": list(digests), "ends_sha256": list(digests.values())}
