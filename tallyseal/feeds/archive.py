"""Parse and restore CSV files archived as a table with one row per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first

from tallyseal.feeds.parsing import parse_lines
from tallyseal.sources.schemas import FEED_FIELDS


def parse_archived_feed(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's archived lines into typed rows, dropping headers and malformed lines."""
    data_lines = feed_lines.filter(f"feed = '{feed}' AND line_no != 1").select(
        "line_text"
    )
    return (
        parse_lines(data_lines, FEED_FIELDS[feed])
        .filter("problem IS NULL")
        .select(*FEED_FIELDS[feed])
    )


def restore_files(
    feed_lines: DataFrame, csv_dir: str, lines_per_part: int = 1_000_000
) -> None:
    """Write the archived lines back out as CSV files, into a new directory that the loader can read.

    Large files are split into parts, each repeating the file's header, so no single task writes the whole file.
    """
    partition_cols = ["feed", "file_name", "part"]
    lines = feed_lines.selectExpr(
        "feed",
        "file_name",
        f"line_no DIV {lines_per_part} AS part",
        "line_no",
        "line_text",
    )
    headers = (
        lines.filter("line_no = 1")
        .groupBy("feed", "file_name")
        .agg(F.min("line_text").alias("header"))
    )
    parts = (
        lines.select(*partition_cols)
        .distinct()
        .join(headers, ["feed", "file_name"], "left")
    )
    (
        lines.filter("line_no != 1")
        .union(parts.selectExpr(*partition_cols, "NULL", "coalesce(header, '')"))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(csv_dir)
    )
