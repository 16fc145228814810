"""Validate CSV columns by name against the feed schema.

Fields are loaded by position, so a supplier swapping or renaming columns of the same type would otherwise go unnoticed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, posexplode

from tallyseal.feeds.parsing import has_invalid_format, split_fields
from tallyseal.operators.combine import union_by_name
from tallyseal.operators.projection import with_column_no_pushdown
from tallyseal.operators.skew import skewed_lookup
from tallyseal.sources.schemas import FEED_FIELDS, FEEDS
from tallyseal.sources.scratch import stored

_STATUS = """
    CASE
        WHEN header_position IS NULL THEN 'missing'
        WHEN declared_position IS NULL THEN 'unexpected'
        WHEN mentions > 1 THEN 'repeated'
        WHEN header_position != declared_position THEN 'moved'
        ELSE 'ok'
    END"""


def check_columns(
    lines: DataFrame, file_key: Sequence[str] = ("feed", "file_name")
) -> DataFrame:
    """Compare each file's header with its feed schema, returning one row per file and ``column_name`` in either.

    ``lines`` must have ``feed``, ``line_text``, ``is_header`` and the ``file_key`` columns. Each output row has the
    ``declared_position`` and first ``header_position`` (both 1-based) and the first matching ``status``: ``missing``,
    ``unexpected``, ``repeated``, ``moved`` or ``ok``. ``bad_values`` counts values that violate the declared format,
    among lines with the same field count as the header. It is null unless the column is both declared and present.

    A missing, empty or incorrectly quoted header is treated as having no columns. Files of unknown feeds are skipped.
    """
    known_lines = lines.filter(col("feed").isin(*FEEDS))
    headers = stored(
        known_lines.groupBy(*file_key)
        .agg(expr("min(if(is_header AND line_text != '', line_text, NULL)) AS header"))
        .select(*file_key, split_fields(col("header")).alias("names"))
    )
    declared = headers.select(*file_key, inline(_declared_columns()))
    actual = headers.select(
        *file_key, posexplode("names").alias("place", "column_name")
    )
    return (
        union_by_name(
            [
                declared,
                actual,
                _find_invalid_values(
                    known_lines.filter("NOT is_header"), headers, file_key
                ),
            ]
        )
        .groupBy(*file_key, "column_name")
        .agg(
            expr("max(position) AS declared_position"),
            expr("min(place) + 1 AS header_position"),
            expr("count(place) AS mentions"),
            expr("count(bad) AS bad"),
        )
        .selectExpr(
            "*",
            f"{_STATUS} AS status",
            "nvl2(declared_position + header_position, bad, NULL) AS bad_values",
        )
        .drop("mentions", "bad")
    )


def _declared_columns() -> Column:
    """Return the schema of the row's feed as an array of ``(column_name, kind, position)`` structs."""

    def build_structs_sql(fields: dict[str, str]) -> str:
        return ", ".join(
            f"struct('{name}' AS column_name, '{dtype}' AS kind, {position} AS position)"
            for position, (name, dtype) in enumerate(fields.items(), 1)
        )

    cases = " ".join(
        f"WHEN '{feed}' THEN array({build_structs_sql(fields)})"
        for feed, fields in FEED_FIELDS.items()
    )
    return expr(f"CASE feed {cases} END")


def _find_invalid_values(
    data_lines: DataFrame, headers: DataFrame, file_key: Sequence[str]
) -> DataFrame:
    """Return one row per field that violates its declared format, resolving columns by header name."""
    with_headers = skewed_lookup(data_lines, headers, file_key, "inner")
    tokenized = with_column_no_pushdown(
        with_headers, "fields", split_fields(col("line_text"))
    )
    exploded = tokenized.filter("size(fields) = size(names)").select(
        "*", inline(_declared_columns())
    )
    values = exploded.withColumn(
        "field", expr("get(fields, int(array_position(names, column_name)) - 1)")
    )
    return values.filter(has_invalid_format(col("field"), col("kind"))).selectExpr(
        *file_key, "column_name", "true AS bad"
    )
