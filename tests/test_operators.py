"""Test the generic operators against brute-force results, using skewed data with one hot key."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyseal.functions.exact import sum_decimals, sum_money, sum_whole
from tallyseal.operators import versions
from tallyseal.operators.graph import (
    find_nearest_sinks,
    find_cycle_nodes,
    shortest_paths,
)
from tallyseal.operators.ranking import add_group_row_number
from tallyseal.operators.sessions import build_event_spans, merge_spans
from tallyseal.operators.skew import salted_lookup, with_group_totals
from tallyseal.operators.versions import flag_latest, get_latest_per_key
from tests.support import (
    NO_SKEW_MITIGATION_CONF,
    collect_sorted_rows,
    session_settings,
    collect_shuffle_stats,
    table,
)

EDGES_SCHEMA = "graph int, node int, target int"


def all_pairs_distances(edges):
    """Compute all-pairs shortest path lengths by relaxing edges until convergence."""
    distances = dict.fromkeys(edges, 1)
    while new_distances := {
        (graph, node, target): distance + 1
        for (graph, node, via), distance in distances.items()
        for edge_graph, source, target in edges
        if (edge_graph, source) == (graph, via)
        and (graph, node, target) not in distances
    }:
        distances |= new_distances
    return distances


def random_edges(count):
    rng = Random(3)
    return sorted(
        {(rng.randrange(2), rng.randrange(25), rng.randrange(25)) for _ in range(count)}
    )


def test_integer_sums_are_exact_beyond_64_bits(spark):
    numbers = [2**63 - 1] * 5 + [-(2**63), -1, 12345]
    total_df = table(spark, "n bigint", *([n] for n in numbers), [None]).agg(
        sum_whole("n")
    )
    assert collect_sorted_rows(total_df) == [(sum(numbers),)]


@pytest.mark.parametrize(
    ("largest", "total"),
    [(0.7, "1.0"), (1e20, "1e+20"), (1e30, "nan"), (float("inf"), "nan")],
)
def test_decimal_sums_do_not_raise_on_overflow(spark, largest, total):
    amounts_df = table(spark, "amount double", [0.1], [largest], [0.2], [None])
    assert [
        str(value)
        for value in amounts_df.agg(
            sum_money("amount"), sum_decimals("amount", 18)
        ).first()
    ] == [total] * 2


def test_salted_joins_match_plain_joins(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, nullif(id % 50, 0), -1) AS key"
    )
    sizes_df = df.groupBy("key").agg(F.count("*").alias("size"))
    expected = collect_sorted_rows(df.join(sizes_df, "key"), "id", "size")
    assert (
        collect_sorted_rows(
            with_group_totals(df, "key", "id", {"size": F.count("*")}), "id", "size"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            salted_lookup(df, sizes_df, ["key"], ["id"], "inner"), "id", "size"
        )
        == expected
    )


def test_flag_latest_flags_one_row_among_exact_duplicates(spark):
    key_expr = "CASE WHEN id < 10000 THEN -1 WHEN id >= 20000 THEN id DIV 50 END AS key"
    df = spark.range(75_000, numPartitions=17).selectExpr(
        key_expr, "id % 3 AS loaded_at", "nullif(id % 2, 1) AS detail"
    )
    flagged_df = flag_latest(df, "key", "newest")
    assert collect_sorted_rows(
        flagged_df.groupBy(df.columns).count()
    ) == collect_sorted_rows(df.groupBy(df.columns).count())

    latest_rows = collect_sorted_rows(flagged_df.filter("newest").drop("newest"))
    assert latest_rows[:2] == [(None, 2, 0), (-1, 2, 0)]
    assert latest_rows[1:] == collect_sorted_rows(get_latest_per_key(df, "key"))


@pytest.fixture
def deliveries(spark):
    """Return rows for 10,000 keys, of which the first 100 appear twice."""
    return spark.range(10_100, numPartitions=5).selectExpr(
        "id % 10000 AS key", "id AS loaded_at", "-id AS detail"
    )


def test_flag_latest_shuffles_full_rows_only_for_duplicate_keys(spark, deliveries):
    with session_settings(spark, NO_SKEW_MITIGATION_CONF):
        shuffles = collect_shuffle_stats(flag_latest(deliveries, "key", "newest"))
    assert (
        400
        <= sum(row_count for columns, row_count in shuffles if "detail" in columns)
        < 420
    )
    assert sum(row_count for _, row_count in shuffles) < 11_000


@pytest.mark.parametrize("words", [1, 8])
def test_flag_latest_is_correct_with_saturated_duplicate_key_filter(
    deliveries, monkeypatch, words
):
    monkeypatch.setattr(versions, "_FILTER_WORDS", words)
    expected_df = deliveries.selectExpr("*", "loaded_at >= 100")
    assert collect_sorted_rows(
        flag_latest(deliveries, "key", "newest")
    ) == collect_sorted_rows(expected_df)


def test_row_numbers_are_consecutive_across_partitions_of_large_group(spark):
    df = spark.range(9000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, id % 50, -1) AS grp", "hash(id) AS sort", "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_group_row_number(
            df, "grp", ["sort", "id"], "position", {"size": "true"}
        )

    sorted_rows = collect_sorted_rows(df)
    group_sizes = Counter(group for group, _, _ in sorted_rows)
    row_numbers = Counter()
    expected = []
    for group, _, row_id in sorted_rows:
        row_numbers[group] += 1
        expected.append((group, row_numbers[group], row_id, group_sizes[group]))
    assert collect_sorted_rows(numbered_df, "grp", "position", "id", "size") == expected


def test_continuous_activity_aggregates_to_one_span_per_half_hour(spark):
    ts_expr = "TIMESTAMP_NTZ '2026-03-07 00:00:00' + make_dt_interval(0, 0, 0, id) AS event_ts"
    spans_df = build_event_spans(
        spark.range(2 * 86_400).selectExpr(
            "1L AS user_id", ts_expr, "id AS storage_bytes"
        ),
        1800,
    )
    assert spans_df.count() == 96
    assert collect_sorted_rows(merge_spans(spans_df, 1800)) == [
        (1, 1, "2026-03-07 00:00:00", "2026-03-08 23:59:59", 172_800, 172_799)
    ]


def test_shortest_paths_handles_cycles_and_long_chains(spark):
    edges = random_edges(70) + [(2, n, (n + 1) % 37) for n in range(37)]
    actual = collect_sorted_rows(
        shortest_paths(table(spark, EDGES_SCHEMA, *edges)),
        "graph",
        "node",
        "target",
        "distance",
    )
    assert actual == sorted(
        (*pair, distance) for pair, distance in all_pairs_distances(edges).items()
    )


def test_find_cycle_nodes_returns_only_nodes_on_cycles(spark):
    edges = random_edges(60) + [
        (2, 0, 0),
        (2, 0, 1),
        (2, 1, 2),
        (2, 2, 3),
        (2, 3, 2),
        (2, 3, 4),
        (2, 5, 0),
    ]
    cycle_nodes = sorted(
        (graph, node)
        for graph, node, target in all_pairs_distances(edges)
        if node == target
    )
    assert (
        collect_sorted_rows(find_cycle_nodes(table(spark, EDGES_SCHEMA, *edges)))
        == cycle_nodes
    )


def make_long_chain_graph():
    """Build chains from the middle to a sink at each end, plus a few random edges and a cycle that reaches no sink."""
    rng = Random(11)
    chain_edges = {
        (graph, n, n - 1 if n < 35 else n + 1)
        for graph in range(6)
        for n in range(1, 70)
    }
    extra_edges = {
        (graph, rng.randrange(1, 70), rng.randrange(10, 60))
        for graph in range(6)
        for _ in range(graph)
    }
    return sorted(chain_edges | extra_edges | {(6, n, (n + 1) % 5) for n in range(8)})


@pytest.mark.parametrize(
    "edges", [random_edges(55), make_long_chain_graph()], ids=["shallow", "deep"]
)
def test_finds_nearest_sink_and_breaks_ties_by_smallest_id(spark, edges):
    nodes = sorted(
        {
            (graph, node)
            for graph, *endpoints in edges
            for node in (*endpoints, *range(25))
        }
    )
    sinks = set(nodes) - {edge[:2] for edge in edges}
    nearest = {sink: (0, sink[1]) for sink in sinks}
    for (graph, node, target), distance in all_pairs_distances(edges).items():
        if (graph, target) in sinks:
            nearest[graph, node] = min(
                nearest.get((graph, node), (distance, target)), (distance, target)
            )

    actual_df = find_nearest_sinks(
        table(spark, "graph int, node int", *nodes), table(spark, EDGES_SCHEMA, *edges)
    )
    expected = sorted((*node, *nearest_sink) for node, nearest_sink in nearest.items())
    assert (
        collect_sorted_rows(actual_df, "graph", "node", "distance", "sink") == expected
    )
