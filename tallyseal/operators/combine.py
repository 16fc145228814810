"""Union and join helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(dfs: Iterable[DataFrame], join_keys: Sequence[str]) -> DataFrame:
    """Return a null-safe full outer join of DataFrames that each have one row per join key."""
    union_df = union_by_name(dfs)
    return union_df.groupBy(*join_keys).agg(
        *(
            expr(f"max({name}) AS {name}")
            for name in union_df.columns
            if name not in join_keys
        )
    )
