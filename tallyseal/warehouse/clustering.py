"""Partitioning and clustering of the fact tables so that scans can prune by period."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyseal.session import run_concurrently
from tallyseal.sources.schemas import USAGE_FACT
from tallyseal.sources.tables import TableFolder, TableProvider
from tallyseal.warehouse.freshness import FACT_DATE_COLUMNS


def clustered(fact_name: str, df: DataFrame) -> DataFrame:
    """Repartition and sort a fact table so that Parquet statistics allow data skipping by period and user.

    A large period is spread over many tasks. Each usage file covers a distinct range of days and users.
    """
    if fact_name == USAGE_FACT:
        return df.repartitionByRange("date_day", "user_id").sortWithinPartitions(
            "date_day", "user_id"
        )
    return cluster_by_date(df, "month_start")


def cluster_by_date(df: DataFrame, date_col: str) -> DataFrame:
    """Cluster rows by date, rebalancing partitions to produce evenly sized files."""
    return df.hint("rebalance", date_col).sortWithinPartitions(date_col)


def publish_clustered(
    spark: SparkSession, facts: TableProvider, output_dir: str
) -> TableFolder:
    """Write both fact tables partitioned by period, overwriting any existing copy, and return the output folder."""
    output = TableFolder(spark, output_dir)
    writes = [
        partial(output.write, fact, clustered(fact, facts[fact]), col)
        for fact, col in FACT_DATE_COLUMNS.items()
    ]
    run_concurrently(spark, writes)
    return output
