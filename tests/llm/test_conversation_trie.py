"""Tests of the conversation trie against an in-memory prefix index. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyseal.llm import list_ranking
from tallyseal.llm.conversation_trie import build_conversation_trie
from tallyseal.llm.turn_prefixes import compute_turn_prefixes
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS
from tests.support import (
    NO_SKEW_MITIGATION_CONF,
    collect_sorted_rows,
    session_settings,
    table,
    count_rows_per_partition,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
OUTPUT_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()
EMPTY_CONVERSATION_IDS = (-5, 10**15)


def generate_turns():
    """Generate short branching conversations with tied turn numbers, two long ones that diverge late, and edge cases."""
    rng = random.Random(0)
    roles = ["user", "assistant", None, ""]
    texts = ["hi", "hi there", None]
    return [
        *(
            (
                conversation * 997,
                rng.choice([turn, turn, turn, 0, None]),
                rng.choice(roles),
                rng.choice(texts),
            )
            for conversation in range(-20, 200)
            for turn in range(rng.randrange(1, 5))
        ),
        *(
            (conv_id, turn, "user", "same" if turn < 280 else str(conv_id))
            for conv_id in (1, 2)
            for turn in range(300)
        ),
        *(
            (conv_id, 0, "user", text)
            for conv_id in (3, 4)
            for text in [*EDGE_CASE_TEXTS, "many words " * 300_000]
        ),
        *[(5, 0, "ab", "c"), (6, 0, "a", "bc"), (None, 0, "user", "of nobody")],
    ]


def build_prefix_index(turns):
    """Map each prefix to the IDs of the conversations that start with it and of those that match it exactly."""
    turns_by_id = {conv_id: [] for conv_id in EMPTY_CONVERSATION_IDS}
    prefix_ids = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            turns_by_id.setdefault(conv_id, []).append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    for conv_id in sorted(turns_by_id):
        path = tuple(turn[2:] for turn in sorted(turns_by_id[conv_id]))
        terminal_ids[path].append(conv_id)
        for depth in range(len(path) + 1):
            prefix_ids[path[:depth]].append(conv_id)
    return prefix_ids, terminal_ids


def expected_nodes(turns):
    prefix_ids, terminal_ids = build_prefix_index(turns)
    child_stats = defaultdict(list)
    for path in sorted(prefix_ids, key=len, reverse=True):
        ids, children = prefix_ids[path], child_stats[path]
        leaves = sum(leaves for leaves, _ in children) or 1
        saved = sum(saved for _, saved in children) + (len(ids) - 1) * len(
            path and path[-1][1].encode().split()
        )
        digest = hashlib.sha256(
            ",".join(map(str, terminal_ids[path])).encode()
        ).hexdigest()
        yield ids[0], len(path), prefix_ids[path[:-1]][0] if path else None, len(
            ids
        ), len(children), leaves, saved, digest
        child_stats[path[:-1]].append((leaves, saved))


@pytest.fixture(scope="module")
def turns(spark):
    arrow_table = pa.table(
        list(zip(*generate_turns(), strict=True)), ["conv_id", "turn", "role", "text"]
    )
    return spark.createDataFrame(arrow_table).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "depth", "digest"], lit("extra"))
    )


@pytest.fixture(scope="module")
def trie(spark, turns):
    extra_ids = table(
        spark,
        "conv_id bigint",
        *([conv_id] for conv_id in (*EMPTY_CONVERSATION_IDS, 1, None)),
    )
    return build_conversation_trie(turns, extra_ids, group_arcs=200)


def test_nodes_match_reference_prefix_index(trie):
    assert collect_sorted_rows(trie.with_ending_digests(), *OUTPUT_COLUMNS) == sorted(
        expected_nodes(generate_turns())
    )


def test_euler_tour_nests_subtrees_and_visits_every_prefix(trie, turns):
    arcs = {}
    for node in trie.with_texts(turns).collect():
        arcs |= {node.tour_enter: node, node.tour_exit: node}
    path, visited_prefixes = [], set()
    for position in range(1, len(arcs) + 1):
        if position == arcs[position].tour_exit:
            assert path.pop() == arcs[position]
        else:
            path.append(arcs[position])
            visited_prefixes.add(tuple((node.role, node.text) for node in path[1:]))
    assert not path and visited_prefixes == set(build_prefix_index(generate_turns())[0])


def test_empty_input_produces_no_nodes(spark):
    assert (
        collect_sorted_rows(
            build_conversation_trie(table(spark, TURNS_SCHEMA)).with_ending_digests(),
            *OUTPUT_COLUMNS,
        )
        == []
    )


def test_heavily_duplicated_turn_is_numbered_across_partitions(spark):
    skewed_df = spark.range(8000, numPartitions=2).selectExpr(
        "1L AS conv_id", "0 AS turn", "'user' AS role", "'hi' AS text"
    )
    with session_settings(spark, NO_SKEW_MITIGATION_CONF):
        prefixes = compute_turn_prefixes(skewed_df)
        assert max(count_rows_per_partition(prefixes.filter("depth > 0"))) < 4000
        assert collect_sorted_rows(
            prefixes, "count(DISTINCT depth)", "max(depth)", "count(DISTINCT node)"
        ) == [(8000,) * 3]


def test_list_ranking_bounds_group_size_when_lists_span_groups(spark, monkeypatch):
    max_group_sizes = []
    map_groups = list_ranking.map_groups

    def spy_map_groups(arcs, *args):
        max_group_sizes.append(
            max(size for _, size in arcs.groupBy("group").count().collect())
        )
        return map_groups(arcs, *args)

    monkeypatch.setattr(list_ranking, "map_groups", spy_map_groups)
    endpoints = "binary(string(id)) AS tail", "binary(string(id + 1)) AS head"
    arcs = (
        spark.range(1200)
        .filter("id != 1000")
        .selectExpr(*endpoints, "id % 5 - 1 AS weight", "id % 4 AS group")
    )
    ranked = list_ranking.prefix_sums(arcs, ["weight"], group_arcs=300)

    id_ranges = range(1000), range(1001, 1200)
    expected_sums = [
        total
        for arc_ids in id_ranges
        for total in accumulate(arc_id % 5 - 1 for arc_id in arc_ids)
    ]
    assert [
        total for _, total in collect_sorted_rows(ranked, "int(string(head))", "weight")
    ] == expected_sums
    assert len(max_group_sizes) > 2 and max(max_group_sizes) < 400
