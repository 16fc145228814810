"""Sample a bounded number of labelled rows for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from tallyseal.sources.scratch import stored

_OVERSAMPLE_MARGIN = 100


def sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Return up to ``max_examples`` (doc_id, label) rows, sampled by ID hash, with a broadcast hint.

    Labels must be 0 or 1. Null IDs, other labels and IDs with conflicting labels are dropped; the rest are deduplicated.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.min("label").cast("int").alias("label"), F.max("label").alias("greatest")
        )
        .filter("label = greatest")
    )
    return broadcast(
        stored(
            bounded_sample(
                valid_labels, ["doc_id"], valid_labels.count(), max_examples
            ).drop("greatest")
        )
    )


def bounded_sample(
    df: DataFrame, keys: list[str], total_rows: int, limit: int
) -> DataFrame:
    """Return the ``limit`` rows with the lowest key hashes. ``total_rows`` is the row count of ``df``.

    A map-side filter drops nearly all other rows, so the final task receives only about twice ``limit`` rows.
    """
    normalized_hash = xxhash64(*keys) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash * total_rows <= 2 * limit + _OVERSAMPLE_MARGIN)
        .orderBy(normalized_hash, *keys)
        .limit(limit)
    )
