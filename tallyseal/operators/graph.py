"""Reachability algorithms over multiple directed graphs.

``edges`` has the columns ``graph``, ``node`` and ``target``. Work is partitioned by node, never by graph alone, so one
very large graph is no slower than many small ones. Each iteration is checkpointed, and there is no depth limit.

Broadcast joins are avoided. Spark estimates an iteration's size from its compressed files, which are much smaller than
the rows in memory, and would collect all edges on the driver in every iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyseal.operators.combine import union_by_name
from tallyseal.operators.skew import force_shuffle_join, salted_lookup
from tallyseal.sources.scratch import checkpointed, stored


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every ``(graph, node, target)`` connected by a path, with the minimum hop count as ``distance``.

    A node reaches itself only through a cycle. The search depth doubles each iteration: a new shortest path of up to
    twice the current depth is a path of exactly that depth followed by an already known path.
    """
    depth = 1
    paths = checkpointed(edges.distinct().withColumn("distance", lit(1)))
    while not (frontier := paths.filter(f"distance = {depth}")).isEmpty():
        prefixes = frontier.selectExpr("graph", "node", "target AS via")
        suffixes = paths.selectExpr(
            "graph", "node AS via", "target", f"distance + {depth} AS distance"
        )
        # A high-degree node produces incoming x outgoing paths, so salt the incoming side across tasks.
        extended_paths = salted_lookup(
            force_shuffle_join(prefixes), suffixes, ["graph", "via"], ["node"], "inner"
        )
        candidates = paths.unionByName(extended_paths.drop("via"))
        paths = checkpointed(
            candidates.groupBy("graph", "node", "target").agg(
                F.min("distance").alias("distance")
            )
        )
        depth *= 2
    return paths


def find_nearest_sinks(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nearest ``sink`` and its ``distance`` for each node that can reach one.

    A sink is a member of ``nodes`` with no outgoing edges. Ties go to the smallest sink. The search runs backwards
    from all sinks at once and keeps one row per node, never one per pair. Both inputs are read more than once and
    should be checkpointed.
    """
    sinks = force_shuffle_join(nodes).join(
        edges.select("graph", "node").distinct(), ["graph", "node"], "left_anti"
    )
    nearest_sinks = checkpointed(
        sinks.selectExpr(
            "graph", "node", "0 AS distance", "node AS sink", "true AS improved"
        )
    )
    weighted_edges = edges.withColumn("length", lit(1))
    while not nearest_sinks.filter("improved").isEmpty():
        weighted_edges = checkpointed(_compress_paths(weighted_edges))
        nearest_sinks = checkpointed(_propagate_sinks(nearest_sinks, weighted_edges))
    return nearest_sinks.drop("improved")


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Each ``(graph, node)`` that reaches itself. ``edges`` is read more than once and should be checkpointed.

    Whatever leads to no cycle or follows from none is peeled off first. Each other node is labelled with the luckiest
    node that it reaches and the luckiest that reaches it, by a random draw. An edge whose ends have different labels
    is on no cycle. Where all four labels are one node, the edge lies in that node's strongly connected component. The
    remaining edges draw again. No step has more rows than there are nodes or edges.
    """
    unresolved_edges = stored(
        _prune_dead_ends(checkpointed(_reverse_edges(_prune_dead_ends(edges))))
    )
    cycle_edge_dfs = [unresolved_edges.limit(0)]
    while not unresolved_edges.isEmpty():
        labels = _propagate_min_labels(unresolved_edges, draw=len(cycle_edge_dfs))
        with_source_labels = salted_lookup(
            force_shuffle_join(unresolved_edges),
            labels,
            ["graph", "node"],
            ["target"],
            "inner",
        )
        with_both_labels = _join_targets(
            with_source_labels, labels.withColumnRenamed("labels", "target_labels")
        )
        same_label_edges = with_both_labels.filter("labels = target_labels")
        classified_edges = stored(
            same_label_edges.selectExpr(
                *unresolved_edges.columns, "labels.ahead = labels.behind AS closed"
            )
        )
        cycle_edge_dfs.append(classified_edges.filter("closed"))
        unresolved_edges = classified_edges.filter("NOT closed").drop("closed")
    return union_by_name(cycle_edge_dfs).select("graph", "node").distinct()


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("graph", "target AS node", "node AS target")


def _propagate_min_labels(edges: DataFrame, draw: int) -> DataFrame:
    """Label each node with its minimum-rank descendant (``ahead``) and ancestor (``behind``), including itself.

    Ranks are hashes seeded by ``draw``. Each node takes the minimum of its own label, its targets' labels and the label
    of the node its label points to. With random ranks, this pointer jumping covers a path of length n in O(log n) steps.
    """
    edges_by_direction = {"true": edges, "false": _reverse_edges(edges)}
    bidirectional_edges = union_by_name(
        df.withColumn("graph", expr(f"struct(graph, {is_forward} AS ahead)"))
        for is_forward, df in edges_by_direction.items()
    )
    nodes = bidirectional_edges.selectExpr(
        "graph", "explode(array(node, target)) AS node"
    ).distinct()
    initial_label_expr = (
        f"struct(xxhash64({draw}, node) AS lot, node AS owner) AS label"
    )
    # stored() gives accurate size statistics. A checkpoint keeps Spark's estimate, which each self-join would square.
    labels = stored(nodes.selectExpr("*", initial_label_expr, "true AS improved"))
    while not (updated_labels := labels.filter("improved")).isEmpty():
        pointer_edges = labels.selectExpr("graph", "node", "label.owner AS target")
        candidates = union_by_name(
            [
                _join_targets(bidirectional_edges, updated_labels),
                _join_targets(pointer_edges, labels),
            ]
        ).withColumn("improved", lit(True))
        candidates_by_node = union_by_name(
            [labels.withColumn("improved", lit(False)), candidates]
        ).groupBy("graph", "node")
        min_labels = candidates_by_node.agg(
            expr("min(struct(label, improved)) AS best")
        )
        labels = stored(min_labels.select("graph", "node", "best.*"))
    labels_expr = "struct(max(if(graph.ahead, label, NULL)) AS ahead, max(if(graph.ahead, NULL, label)) AS behind) AS labels"
    return labels.groupBy(col("graph.graph").alias("graph"), "node").agg(
        expr(labels_expr)
    )


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Return the edges whose target can reach a cycle, by dropping edges to dead ends until convergence."""
    weighted_edges = edges.withColumn("length", lit(1))
    previous_count = None
    current_count = edges.count()
    while current_count not in (0, previous_count):
        weighted_edges = checkpointed(
            _compress_paths(weighted_edges, keep_dead_ends=False)
        )
        previous_count = current_count
        current_count = weighted_edges.count()
    return _join_targets(edges, weighted_edges.select("graph", "node").distinct())


def _join_targets(edges: DataFrame, nodes: DataFrame, how: str = "inner") -> DataFrame:
    """Join each edge to its target's row in ``nodes``. The join is salted to avoid skew on high in-degree nodes."""
    targets = nodes.withColumnRenamed("node", "target")
    return salted_lookup(
        force_shuffle_join(edges), targets, ["graph", "target"], ["node"], how
    )


def _propagate_sinks(nearest_sinks: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    """Propagate sinks backwards by one edge, setting ``improved`` where a node finds a strictly better result."""
    candidates = _join_targets(weighted_edges, nearest_sinks)
    return (
        nearest_sinks.withColumn("improved", lit(False))
        .union(
            candidates.selectExpr("graph", "node", "distance + length", "sink", "true")
        )
        .groupBy("graph", "node")
        .agg(expr("min(struct(distance, sink, improved)) AS best"))
        .select("graph", "node", "best.*")
    )


def _compress_paths(
    weighted_edges: DataFrame, keep_dead_ends: bool = True
) -> DataFrame:
    """Redirect each edge to its target's successor if there is only one. Halves chain depth without adding edges."""
    single_successor = expr(
        "if(min(target) = max(target), struct(min(target) AS beyond, min(length) AS further), NULL)"
    )
    successors = weighted_edges.groupBy("graph", "node").agg(
        single_successor.alias("way")
    )
    # The length can only overflow on a cycle with no exit, where it is never used.
    return _join_targets(
        weighted_edges, successors, "left" if keep_dead_ends else "inner"
    ).selectExpr(
        "graph",
        "node",
        "coalesce(way.beyond, target) AS target",
        "try_add(length, coalesce(way.further, 0)) AS length",
    )
