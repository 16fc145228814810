"""Load a directory of CSV files with headers.

The first path segment under the directory identifies the feed, and the second is the file name::

    users.csv
    usage_events/2026-01-05.csv.gz
    feed=refunds/file_name=january.csv/part-00000.csv

The last form is Spark's partition layout, where all part files under ``file_name=`` make up one logical file.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, create_map, expr, lit, try_element_at

from tallyseal.feeds.columns import check_columns
from tallyseal.feeds.parsing import parse_lines, split_fields
from tallyseal.operators.combine import union_by_name
from tallyseal.operators.skew import skewed_lookup
from tallyseal.session import run_concurrently
from tallyseal.sources.files import percent_decode_sql
from tallyseal.sources.listing import list_files
from tallyseal.sources.partitioned import NULL_PARTITION
from tallyseal.sources.schemas import FEED_FIELDS, SCHEMAS
from tallyseal.sources.scratch import stored
from tallyseal.sources.storage import Storage
from tallyseal.sources.tables import TableFolder, create_empty_df

# Hidden paths that Spark's readers skip, and the marker files among them that are known to contain no data.
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$"
_MARKER_FILE_PATTERN = r"(^|/)(_SUCCESS|\.[^/]*\.crc)$"


def load_feeds(spark: SparkSession, csv_dir: str, output_dir: str) -> TableFolder:
    """Load all files, overwriting the tables from the previous load, and return the output table folder.

    Writes one table per feed, plus ``rejected_lines`` and a ``load_report`` with one row per file.
    Fields are loaded by position, so ``header_mismatches`` lists files whose header differs from the schema.
    ``skipped_files`` lists files that were not read because a path segment starts with ``_`` or a dot.
    Files are read and parsed once, and large files are split across tasks.
    """
    output = TableFolder(spark, output_dir)
    paths = _paths_by_feed(spark, csv_dir)

    def load_feed(feed: str) -> DataFrame:
        lines = stored(_parse_feed_lines(_read_lines(spark, paths[feed]), feed))
        enriched = _with_file_and_header(lines, paths[feed]).withColumn(
            "feed", lit(feed)
        )
        if feed in FEED_FIELDS:
            output.write(
                feed,
                enriched.filter("problem IS NULL AND NOT is_header").select(
                    *FEED_FIELDS[feed]
                ),
            )
        problem_sql = "if(is_header, 'header', problem) AS problem"
        return enriched.selectExpr(
            "feed", "file_name", "line_text", problem_sql, "null_fields"
        )

    def write_skipped_files() -> None:
        hidden_files = list_files(spark, csv_dir).filter(
            col("file_name").rlike(_HIDDEN_PATH_PATTERN)
        )
        output.write(
            "skipped_files",
            hidden_files.filter(~col("file_name").rlike(_MARKER_FILE_PATTERN)),
        )

    _, *feed_results = run_concurrently(
        spark, [write_skipped_files, *(partial(load_feed, feed) for feed in paths)]
    )
    line_results = union_by_name(feed_results)
    is_rejected = "problem NOT IN ('header', 'empty_line')"
    reports = {
        "rejected_lines": line_results.filter(is_rejected)
        .drop("null_fields")
        .withColumnRenamed("problem", "reason"),
        "header_mismatches": _find_header_mismatches(
            line_results.filter("problem = 'header'")
        ),
        "load_report": line_results.groupBy("feed", "file_name").agg(
            expr("count_if(problem IS NULL) AS loaded_rows"),
            expr(f"count_if({is_rejected}) AS rejected_rows"),
            expr("count_if(problem = 'empty_line') AS empty_lines"),
            expr("sum(if(problem IS NULL, null_fields, 0)) AS null_fields"),
        ),
    }
    run_concurrently(
        spark, [partial(output.write, name, df) for name, df in reports.items()]
    )
    return output


def check_csv_folder(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Run :func:`check_columns` on each ``path`` of the four feeds in a directory, using each file's own header."""
    paths = _paths_by_feed(spark, csv_dir)
    lines = union_by_name(
        _read_lines(spark, paths[feed]).withColumn("feed", lit(feed))
        for feed in FEED_FIELDS
    )
    return check_columns(_with_file_and_header(stored(lines), []), ["feed", "path"])


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained metric registry from Parquet or CSV. An invalid CSV header or line is an error.

    An optional last column, ``source_name``, names the fact table whose freshness a metric depends on.
    """
    strict_csv = {
        "format": "csv",
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "mode": "FAILFAST",
    }
    read = partial(
        spark.read.load,
        path,
        **(strict_csv if path.endswith(".csv") else {"format": "parquet"}),
    )
    optional_ddl = ", source_name string" if "source_name" in read().columns else ""
    return read(schema=SCHEMAS["metric_registry"] + optional_ddl)


def _find_header_mismatches(headers: DataFrame) -> DataFrame:
    cols_by_feed = create_map(
        *(
            lit(item)
            for feed, fields in FEED_FIELDS.items()
            for item in (feed, list(fields))
        )
    )
    declared_cols = try_element_at(cols_by_feed, "feed")
    mismatches = headers.filter(
        declared_cols.isNotNull()
        & ~split_fields(col("line_text")).eqNullSafe(declared_cols)
    )
    header_cols = col("line_text").alias("header"), array_join(
        declared_cols, ","
    ).alias("declared_header")
    return mismatches.select("feed", "file_name", *header_cols).distinct()


def _paths_by_feed(spark: SparkSession, csv_dir: str) -> dict[str, list[str]]:
    storage = Storage(spark)
    if not storage.exists(csv_dir):
        raise FileNotFoundError(f"there is no folder {csv_dir}")
    paths = defaultdict(list, {feed: [] for feed in FEED_FIELDS})
    for entry in storage.children(csv_dir):
        if entry.name.startswith("feed="):
            paths[
                unquote(entry.name.removeprefix("feed=").replace(NULL_PARTITION, ""))
            ].append(entry.path)
        elif not entry.name.startswith((".", "_")):
            paths[
                entry.name if entry.is_folder else entry.name.partition(".")[0]
            ].append(entry.path)
    return paths


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with their file ``path`` and a monotonically increasing ``place`` (null after the first block)."""
    if not paths:
        return create_empty_df(spark, "path string, place bigint, line_text string")
    return spark.read.text(list(paths), recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place",
        "value AS line_text",
    )


def _parse_feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Parse lines into typed columns, adding ``problem`` and a ``null_fields`` count."""
    if feed not in FEED_FIELDS:
        return lines.selectExpr(
            "*",
            "if(line_text = '', 'empty_line', 'unknown_feed') AS problem",
            "0 AS null_fields",
        )
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in FEED_FIELDS[feed])
    return parse_lines(lines, FEED_FIELDS[feed]).withColumn(
        "null_fields", expr(null_count_sql)
    )


def _with_file_and_header(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Add ``file_name`` and an ``is_header`` flag that marks each file's first line, regardless of its content."""
    depth = max(
        (len([segment for segment in path.split("/") if segment]) for path in paths),
        default=1,
    )
    files = (
        lines.groupBy("path")
        .agg(F.min("place").alias("header_place"))
        .selectExpr(
            "*", f"array_remove(split({percent_decode_sql('path')}, '/'), '') AS steps"
        )
        .selectExpr(
            "path",
            "header_place",
            f"coalesce(get(steps, {depth}), get(steps, {depth - 1})) AS step",
        )
    )
    partition_value = percent_decode_sql(
        f"replace(substring_index(step, '=', -1), '{NULL_PARTITION}')"
    )
    file_name = expr(f"if(startswith(step, 'file_name='), {partition_value}, step)")
    # Materialize the file list so Spark knows its size and can join it without shuffling the lines.
    file_lookup = stored(
        files.select("path", "header_place", file_name.alias("file_name"))
    )
    joined = skewed_lookup(lines, file_lookup, ["path"], "inner")
    return joined.withColumn("is_header", expr("(place = header_place) IS TRUE"))
