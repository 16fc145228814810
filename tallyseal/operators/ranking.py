"""Row numbering for groups that may be too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    row_number,
    spark_partition_id,
)

from tallyseal.sources.scratch import cached, checkpointed


def add_group_row_number(
    df: DataFrame,
    group_key: str,
    order_by: Sequence[str],
    output_column: str,
    count_conditions: Mapping[str, str],
) -> DataFrame:
    """Add a 1-based row number within each non-null group as ``output_column``, plus group-level counts.

    ``count_conditions`` maps each new column to the predicate it counts. ``order_by`` must be unique within a group.
    Rows are evenly range-partitioned, so a large group spans many partitions. Each partition numbers its own rows,
    and only the per-partition counts are combined to compute the offsets.
    """
    # Range boundaries are sampled, so checkpoint to ensure both downstream branches see the same partitioning.
    with cached(df):
        partitioned_df = checkpointed(
            df.repartitionByRange(group_key, *order_by).withColumn(
                "_slice", spark_partition_id()
            )
        )

    group_window = Window.partitionBy(group_key)
    partition_counts = [
        count_if(expr(condition)).alias(name)
        for name, condition in count_conditions.items()
    ]
    offsets_df = (
        partitioned_df.groupBy(group_key, "_slice")
        .agg(count("*").alias("_size"), *partition_counts)
        .select(
            group_key,
            "_slice",
            (F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")).alias(
                "_rows_before"
            ),
            *(F.sum(name).over(group_window).alias(name) for name in count_conditions),
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy(group_key, "_slice").orderBy(*order_by)
    )
    numbered_df = partitioned_df.join(offsets_df, [group_key, "_slice"]).withColumn(
        output_column, col("_rows_before") + local_row_number
    )
    return numbered_df.drop("_slice", "_rows_before")
