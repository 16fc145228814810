"""Deduplicate records by selecting the latest version of each key.

The latest version has the greatest ``loaded_at``. Ties are broken by the remaining columns in schema order,
descending with nulls last, so the result is deterministic regardless of read order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

# Maximum number of 64-bit words in the duplicate-key Bloom filter, regardless of table size. Must be a power of two.
_FILTER_WORDS = 1 << 19


def _is_latest(rows: DataFrame, key: str, *partition_cols: Column | str) -> Column:
    order_cols = [
        "loaded_at",
        *(name for name in rows.columns if name not in (key, "loaded_at")),
    ]
    window = Window.partitionBy(key, *partition_cols).orderBy(
        *(desc_nulls_last(name) for name in order_cols)
    )
    return row_number().over(window) == 1


def get_latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each non-null key.

    Spark also applies the rank filter before the shuffle, so each task emits only one row per key.
    """
    return (
        rows.dropna(subset=[key])
        .withColumn("_newest", _is_latest(rows, key))
        .filter("_newest")
        .drop("_newest")
    )


def flag_latest(rows: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for exactly one row per key, the latest.

    Most keys are unique, so their rows need no ranking and stay in their input partitions. Only the keys and possible
    duplicate rows are shuffled. ``rows`` is read more than once, so it should be a scan or a materialized result.
    """
    df = _flag_possible_duplicates(rows, key)
    unique_df = (
        df.filter("NOT _may_repeat").drop("_may_repeat").withColumn(flag_col, lit(True))
    )
    return unique_df.unionByName(
        _flag_latest_two_phase(
            df.filter("_may_repeat").drop("_may_repeat"), key, flag_col
        )
    )


def _flag_possible_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Add ``_may_repeat``, which is true for all rows with a duplicate key (including null) and some false positives.

    There may be too many duplicate keys to broadcast, so a Bloom filter is broadcast instead, with each key setting
    three bits of one word. A saturated filter gives more false positives but never false negatives.
    """
    key_hash = f"xxhash64(`{key}`)"
    word_index = expr(f"{key_hash} & {_FILTER_WORDS - 1}").alias("_word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    duplicate_keys = (
        rows.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    bloom_df = duplicate_keys.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    maybe_duplicate = (
        col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias("_may_repeat")
    )
    return (
        rows.select("*", word_index)
        .join(broadcast(bloom_df), "_word", "left")
        .select(*rows.columns, maybe_duplicate)
    )


def _flag_latest_two_phase(rows: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Flag the latest row per key by ranking within each input partition, then ranking those results globally.

    This limits skew: for any key, a task receives at most one input partition's rows, or one row per partition.
    """
    local_df = rows.withColumn("_heat", spark_partition_id()).withColumn(
        "_won", _is_latest(rows, key, "_heat")
    )
    global_df = local_df.withColumn("_heat", expr("if(_won, -1, _heat)"))
    return global_df.withColumn(
        flag_col, col("_won") & _is_latest(rows, key, "_heat")
    ).drop("_heat", "_won")
