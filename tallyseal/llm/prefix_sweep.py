"""Sort-merge range join of keys to all their prefixes, using only DataFrame operations.

The keys that start with a prefix form one interval in sort order, and any two such intervals are nested or disjoint.
A single sweep over the sorted keys and interval endpoints therefore needs only a stack: push when an interval opens
and pop when it closes. At each key, the stack holds exactly that key's prefixes.

The sorted events are split into short runs that are swept independently. An interval that extends into later runs is
reopened at the start of each, which avoids skew no matter how many keys are equal or share a prefix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyseal.operators.combine import union_by_name
from tallyseal.sources.scratch import stored

_OPEN, _POINT, _CLOSE = 0, 1, 2
_RUN_LENGTH = 64


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """For each row of ``points`` (key, point), find the entries of all ``prefixes`` (key, entry) of its key.

    Keys must be non-null strings, unique within ``prefixes``. The result has ``point``, a unique ``position``, and
    ``entries`` ordered shortest prefix first. Neither side is broadcast, so both can be arbitrarily large.
    """
    events = _build_sorted_events(points, prefixes)
    entry_type, point_type = (
        events.schema[name].dataType.simpleString() for name in ("entry", "point")
    )
    sweep_expr = f"""aggregate(
        events,
        struct(
            CAST(array() AS array<{entry_type}>) AS active,
            CAST(array() AS array<struct<point: {point_type}, position: bigint, entries: array<{entry_type}>>>) AS found),
        (state, event) -> struct(
            CASE event.kind
                WHEN {_OPEN} THEN concat(state.active, array(event.entry))
                WHEN {_CLOSE} THEN slice(state.active, 1, size(state.active) - 1)
                ELSE state.active
            END AS active,
            if(event.kind = {_POINT},
               concat(state.found, array(struct(event.point, event.position, state.active AS entries))),
               state.found) AS found),
        state -> state.found)"""
    return (
        union_by_name([events, _replicate_open_events(events)])
        .groupBy("run")
        .agg(
            expr(
                "sort_array(collect_list(struct(position, kind, entry, point))) AS events"
            )
        )
        .selectExpr(f"inline({sweep_expr})")
    )


def _build_sorted_events(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Sort all points and interval endpoints and assign each an increasing ``position``.

    The result is materialized because the range partition boundaries come from a sample.
    """
    events = union_by_name(
        [
            prefixes.selectExpr(
                "binary(key) AS at", f"{_OPEN} AS kind", "key AS prefix", "entry"
            ),
            points.selectExpr("binary(key) AS at", f"{_POINT} AS kind", "point"),
            # 0xFF is greater than any UTF-8 byte, so this sorts after every key with the prefix.
            prefixes.selectExpr(
                "concat(binary(key), X'FF') AS at", f"{_CLOSE} AS kind", "key AS prefix"
            ),
        ]
    )
    return stored(
        events.withColumn("spread", xxhash64("point", spark_partition_id()))
        .repartitionByRange("at", "kind", "spread")
        .sortWithinPartitions("at", "kind")
        .withColumns(
            {"position": monotonically_increasing_id(), "part": spark_partition_id()}
        )
        .withColumn("run", expr(f"position div {_RUN_LENGTH}"))
        .drop("at", "spread")
    )


def _replicate_open_events(events: DataFrame) -> DataFrame:
    """Replicate each open event to every later run that its interval overlaps.

    Intervals are split into one segment per range partition, and the segments are repartitioned across all tasks
    before they are exploded.
    """
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_bounds = events.groupBy("part").agg(
        F.min("run").alias("first_run"), F.max("run").alias("last_run")
    )
    close_events = events.filter(f"kind = {_CLOSE}").selectExpr(
        "prefix", "part AS closing_part", "run AS closing_run"
    )
    return (
        events.filter(f"kind = {_OPEN}")
        .join(close_events, "prefix")
        .filter("closing_run > run")
        .withColumn("part", explode(sequence("part", "closing_part")))
        .join(partition_bounds, "part")
        .selectExpr(
            "*",
            "greatest(run + 1, first_run) AS since",
            "least(closing_run, last_run) AS until",
        )
        .filter("since <= until")
        .repartition(num_partitions)
        .selectExpr(
            "position", "kind", "entry", "explode(sequence(since, until)) AS run"
        )
    )
