"""Number the turns of each conversation and identify each turn prefix by a 128-bit hash.

A prefix hash is the XOR of the hashes of its (depth, turn) pairs. XOR is associative, so the sorted turns can be
range-partitioned into evenly sized slices, and a conversation of any length can span as many partitions as it needs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    expr,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyseal.llm.bloom import build_duplicate_bloom_filter
from tallyseal.llm.columns import sanitize_text
from tallyseal.sources.scratch import stored

# Hash of the empty prefix.
ROOT_PREFIX = bytes(16)

_HASH_HALVES = ("high", "low")


def turn_digest() -> Column:
    """Return a digest that identifies a turn by its ``role`` and ``text``, treating null as empty."""
    role = sanitize_text("role")
    text = sanitize_text("text")
    return substring(
        unhex(sha2(concat(length(role), lit(":"), role, text), 256)),
        1,
        len(ROOT_PREFIX),
    )


def compute_turn_prefixes(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``digest``, ``n_words``, ``parent`` and ``node``.

    ``parent`` hashes the prefix before the turn and ``node`` the prefix including it. Turns are ordered by ``turn``
    (nulls first), then by role and text.
    """
    numbered = _with_running_aggregate(
        _partition_into_slices(turns).withColumn("depth", lit(1)), "sum", ["depth"]
    )
    hashes = {
        half: xxhash64("depth", substring("digest", 1 + 8 * i, 8))
        for i, half in enumerate(_HASH_HALVES)
    }
    prefixes = _with_running_aggregate(
        numbered.withColumns(hashes), "bit_xor", list(_HASH_HALVES)
    )
    return prefixes.select(
        "conv_id",
        "depth",
        "digest",
        "n_words",
        _concat_hash_halves(
            *(col(half).bitwiseXOR(hashes[half]) for half in _HASH_HALVES)
        ).alias("parent"),
        _concat_hash_halves(*map(col, _HASH_HALVES)).alias("node"),
    )


def _partition_into_slices(turns: DataFrame) -> DataFrame:
    """Range-partition turns into ``slice``s ordered by ``position``, dropping their texts.

    The result is materialized to fix the partition boundaries. Text is only needed to break ties between turns with
    the same number, so it is shuffled only for rows that may be tied.
    """
    turn_key = xxhash64("conv_id", "turn")
    may_tie = build_duplicate_bloom_filter(turns, turn_key).might_contain(turn_key)
    hashed_turns = turns.select(
        "conv_id",
        "turn",
        when(may_tie, array(sanitize_text("role"), sanitize_text("text"))).alias(
            "tiebreak"
        ),
        turn_digest().alias("digest"),
        regexp_count(sanitize_text(), lit(r"[^\x20\x09-\x0D]+")).alias("n_words"),
    )
    sort_keys = ["conv_id", "turn", "tiebreak", "copy"]
    return stored(
        stored(hashed_turns.withColumn("copy", monotonically_increasing_id()))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"slice": spark_partition_id(), "position": monotonically_increasing_id()}
        )
        .drop(*sort_keys[1:])
    )


def _with_running_aggregate(
    turns: DataFrame, agg_func: str, columns: list[str]
) -> DataFrame:
    """Replace ``columns`` with their running ``sum`` or ``bit_xor`` within each conversation."""
    earlier_slices = "PARTITION BY conv_id ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carryover = (
        turns.groupBy("conv_id", "slice")
        .agg(*(expr(f"{agg_func}({name}) AS {name}") for name in columns))
        .selectExpr(
            "conv_id",
            "slice",
            *(
                f"{agg_func}({name}) OVER ({earlier_slices}) AS _{name}"
                for name in columns
            ),
        )
        .dropna()
    )
    window = (
        Window.partitionBy("conv_id", "slice")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combine = {
        "sum": lambda left, right: left + right,
        "bit_xor": lambda left, right: left.bitwiseXOR(right),
    }[agg_func]
    running = {
        name: combine(expr(f"{agg_func}({name})").over(window), zeroifnull(f"_{name}"))
        for name in columns
    }
    # The broadcast has at most one row per slice, as only a slice's first conversation can start in an earlier slice.
    return (
        turns.join(broadcast(carryover), ["conv_id", "slice"], "left")
        .withColumns(running)
        .select(*turns.columns)
    )


def _concat_hash_halves(*halves: Column) -> Column:
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))
