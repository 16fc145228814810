"""Joins for skewed data, where a single key may account for a large share of the rows.

:func:`skewed_lookup` avoids shuffling hot-key rows. :func:`with_group_totals` and :func:`salted_lookup` salt each row
by hashing columns that vary within a key, and replicate the other side only for the salts present for that key. A
rare key therefore needs one copy, while a hot key is spread over 64 tasks. All three are deterministic, so they do
not block predicate pushdown.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

_NUM_SALTS = 64

# A key is hot if its row count exceeds both _ORDINARY_ROWS and the total row count divided by _MAX_HOT_KEYS.
_ORDINARY_ROWS, _MAX_HOT_KEYS = 500, 100_000


def skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a skew-aware ``left`` or ``inner`` join to a lookup with one row per key. Either side may be any size.

    ``lookup_df`` is broadcast if it fits the session's broadcast threshold. Otherwise, ``df`` is split by key
    frequency. Non-skewed keys are shuffled once on each side. Rows with a hot or null key stay in their input
    partitions, which keeps even identical rows distributed, and only the lookup rows for hot keys are broadcast
    (Xu et al., 2008). In that case ``df`` is read more than once, so it should be a scan or a materialized result.
    """
    on = list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)

    has_key = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in on))
    hot_keys = broadcast(_find_hot_keys(df, on).filter(has_key))
    shuffled_df = (
        df.filter(has_key).join(hot_keys, on, "left_anti").join(lookup_df, on, how)
    )
    unshuffled_df = df
    if how != "inner":
        flagged_df = df.join(hot_keys.withColumn("_hot", lit(True)), on, "left")
        unshuffled_df = flagged_df.filter(col("_hot") | ~has_key).drop("_hot")
    return shuffled_df.unionByName(
        unshuffled_df.join(broadcast(hot_keys.join(lookup_df, on)), on, how)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of a result's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function, without shuffling a group into one task.

    Rows with a null key and groups whose aggregates fail ``having`` are dropped. ``df`` is read twice.
    """
    salted_df = _add_salt(df, [salt_by])
    salt_mask = expr("bit_or(shiftleft(1L, _salt)) AS _salts")
    agg_df = (
        salted_df.groupBy(key)
        .agg(salt_mask, *(agg.alias(name) for name, agg in aggregates.items()))
        .filter(having)
    )
    exploded_salts = expr(
        f"explode(filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1))"
    )
    return salted_df.join(
        agg_df.withColumn("_salt", exploded_salts), [key, "_salt"]
    ).drop("_salt", "_salts")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on salted keys. The join keys and ``salt_by`` columns are read twice."""
    salted_df = _add_salt(df, salt_by)
    replicated_df = salted_df.select(*on, "_salt").distinct().join(lookup_df, list(on))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join on ``df`` to be a sort-merge join, regardless of either side's estimated size.

    If the result is passed as ``df`` to :func:`salted_lookup`, the hint applies to both of its joins.
    """
    return df.hint("merge")


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hot keys. Each has over ``1 / _MAX_HOT_KEYS`` of the rows, so fewer than ``_MAX_HOT_KEYS`` exist."""
    relative_threshold = df.select(count("*") / _MAX_HOT_KEYS).scalar()
    key_counts = df.groupBy(*on).agg(count("*").alias("_rows"))
    return key_counts.filter(
        col("_rows") > greatest(lit(_ORDINARY_ROWS), relative_threshold)
    ).drop("_rows")


def _add_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    return df.withColumn("_salt", pmod(xxhash64(*salt_by), lit(_NUM_SALTS)).cast("int"))
