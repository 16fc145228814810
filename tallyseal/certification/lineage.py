"""Trace the upstream dependencies of derived and ratio metrics within each run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyseal.certification.gates import with_reconciled_gate
from tallyseal.operators.combine import union_by_name
from tallyseal.operators.graph import (
    find_nearest_sinks,
    find_cycle_nodes,
    shortest_paths,
)
from tallyseal.operators.skew import force_shuffle_join, salted_lookup
from tallyseal.settings import DEFAULT_LIMITS, GateLimits
from tallyseal.sources.scratch import checkpointed


def upstream_metrics(definitions: DataFrame) -> DataFrame:
    """Return each metric's direct and transitive dependencies, and whether each is defined in the run."""
    defined = definitions.selectExpr(
        "run_id AS graph", "metric AS target", "true AS defined"
    ).distinct()
    paths = shortest_paths(_input_edges(definitions))
    return salted_lookup(
        force_shuffle_join(paths), defined, ["graph", "target"], ["node"]
    ).selectExpr(
        "graph AS run_id",
        "node AS metric",
        "target AS upstream_metric",
        "distance",
        "defined IS TRUE AS is_defined",
    )


def find_definition_errors(definitions: DataFrame) -> DataFrame:
    """Return each ``problem`` that prevents a run's metric from being evaluated and that name checks cannot detect.

    The problems are ``defined_twice`` (duplicate definition), ``no_inputs`` (derived or ratio metric without inputs),
    ``on_cycle`` (circular dependency) and ``undefined_input`` (undefined direct or transitive dependency).
    """
    lacks_inputs = (
        "metric_type IN ('derived', 'ratio') AND get(array_compact(inputs), 0) IS NULL"
    )
    metric_flags = (
        definitions.filter("metric IS NOT NULL")
        .groupBy("run_id", "metric")
        .agg(
            expr("count(*) > 1 AS defined_twice"),
            expr(f"bool_or({lacks_inputs}) AS no_inputs"),
        )
    )
    edges = checkpointed(_input_edges(definitions).distinct())
    defined = force_shuffle_join(
        metric_flags.selectExpr("run_id AS graph", "metric AS node")
    )
    undefined = (
        edges.selectExpr("graph", "target AS node")
        .distinct()
        .join(defined, ["graph", "node"], "left_anti")
    )
    error_dfs = [
        metric_flags.unpivot(["run_id", "metric"], None, "problem", "found")
        .filter("found")
        .drop("found"),
        find_cycle_nodes(edges).selectExpr("graph", "node", "'on_cycle'"),
        find_nearest_sinks(undefined, edges)
        .filter("distance > 0")
        .selectExpr("graph", "node", "'undefined_input'"),
    ]
    return union_by_name(df.toDF("run_id", "metric", "problem") for df in error_dfs)


def find_root_causes(
    readings: DataFrame, definitions: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """For each metric that fails reconciliation, find the nearest failing dependency with no failing inputs of its own.

    This root cause is the metric to fix first. It is null for a metric that only reaches a cycle of failing metrics.
    """
    failed = with_reconciled_gate(readings, limits).filter(
        "reconciled.status = 'FAIL' AND metric IS NOT NULL"
    )
    failing = checkpointed(
        failed.selectExpr("run_id AS graph", "metric AS node").distinct()
    )
    failing_edges = checkpointed(
        _input_edges(definitions)
        .distinct()
        .join(force_shuffle_join(failing), ["graph", "node"], "left_semi")
        .join(
            force_shuffle_join(failing.withColumnRenamed("node", "target")),
            ["graph", "target"],
            "left_semi",
        )
    )
    causes = force_shuffle_join(failing).join(
        find_nearest_sinks(failing, failing_edges), ["graph", "node"], "left"
    )
    return causes.selectExpr(
        "graph AS run_id", "node AS metric", "sink AS root_metric", "distance"
    )


def _input_edges(definitions: DataFrame) -> DataFrame:
    return definitions.selectExpr(
        "run_id AS graph", "metric AS node", "explode(inputs) AS target"
    ).dropna()
