"""Parse and verify certificate files, represented as rows with a ``file_name`` and the full file ``content``."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    from_json,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyseal.functions.canonical_json import (
    Member,
    has_valid_checksum,
    parse_verbatim,
)
from tallyseal.operators.projection import with_column_no_pushdown
from tallyseal.sources.schemas import CERTIFICATE_SCHEMA
from tallyseal.sources.scratch import cached
from tallyseal.sources.tables import TableFolder
from tallyseal.sources.task_files import distribute_library

CERTIFICATE_FILE = "metric_certificate_{}.json"
_PREFIX, _SUFFIX = CERTIFICATE_FILE.split("{}")

# Read fields as raw JSON text first, so that a type mismatch yields a null instead of failing the whole file.
_NUMERIC_FIELDS = ("semantic_value", "reference_value", "variance_pct")
_RAW_CERTIFICATE_SCHEMA = """struct<metric variant, owner string, definition_source string, gates array<string>, semantic_value string,
    reference_value string, variance_pct string, as_of string, checksum string>"""
_GATE_SCHEMA = "name string, status string, detail string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_certificates(files: DataFrame) -> DataFrame:
    """Parse the certificate files in ``files`` into a ``certificate`` struct column, which is null if unreadable.

    A file is readable if it is one complete JSON object whose ``metric`` is a string and whose ``gates`` is an array.
    For duplicate keys, the last value is used.
    """
    # Spark's parser ignores trailing content after a complete value. To detect it, wrap the content in an array
    # that must end with a sentinel holding the file's own hash.
    wrapped_json = expr(
        """concat('{"items": [', content, ', {"checksum": ', xxhash64(content), '}]}')"""
    )
    parsed_json = from_json(
        wrapped_json,
        f"items array<{_RAW_CERTIFICATE_SCHEMA}>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    is_readable = expr(
        """
        _json.broken IS NULL AND get(_json.items, 1).checksum = string(xxhash64(content))
        AND schema_of_variant(get(_json.items, 0).metric) = 'STRING' AND get(_json.items, 0).gates IS NOT NULL"""
    )

    raw_certificate = col("_json.items")[0]
    fields = {
        name: raw_certificate[name]
        for name in StructType.fromDDL(CERTIFICATE_SCHEMA).names
    }
    fields["metric"] = raw_certificate["metric"].cast("string")
    fields["gates"] = transform(
        raw_certificate["gates"], lambda gate: from_json(gate, _GATE_SCHEMA)
    )
    fields |= {
        name: raw_certificate[name].try_cast("double") for name in _NUMERIC_FIELDS
    }
    certificate = when(
        is_readable, struct(*(value.alias(name) for name, value in fields.items()))
    )
    json_df = with_column_no_pushdown(
        _filter_certificate_files(files), "_json", parsed_json
    )
    return with_column_no_pushdown(json_df, "certificate", certificate).drop("_json")


def readable_certificates(files: DataFrame) -> DataFrame:
    """Return the readable certificate files, replacing ``content`` with one column per certificate field."""
    return _members(parse_certificates(files))


def import_certificates(files: DataFrame, output: TableFolder) -> None:
    """Parse an archive once into the tables ``archived_certificates`` and ``unreadable_certificates``."""
    unreadable_content = expr("nvl2(certificate, NULL, content)")
    with cached(
        parse_certificates(files).withColumn("content", unreadable_content)
    ) as parsed_df:
        output.write("archived_certificates", _members(parsed_df))
        output.write(
            "unreadable_certificates",
            parsed_df.filter("certificate IS NULL").drop("certificate"),
        )


def gate_results(certificates: DataFrame) -> DataFrame:
    """Explode ``gates`` into one row per certificate and gate, numbered from 1 in array order."""
    exploded_df = certificates.selectExpr("*", "posexplode(gates) AS (_index, _gate)")
    gate_cols = (
        f"_gate.{field} AS gate_{field}" for field in ("name", "status", "detail")
    )
    return exploded_df.selectExpr(
        *certificates.drop("gates").columns, "_index + 1 AS gate_no", *gate_cols
    )


def verify_checksums(files: DataFrame) -> DataFrame:
    """Add a checksum ``verdict`` to each certificate file: ``valid``, ``altered`` or ``unreadable``. Ignores formatting."""
    distribute_library(files.sparkSession)

    # Parse each file once, in Python, because Spark's JSON parsers normalize numbers and escape sequences.
    @arrow_udf("string")
    def verify_checksum_udf(contents: pa.Array) -> pa.Array:
        return pa.array(map(_checksum_verdict, contents.to_pylist()), pa.string())

    return (
        _filter_certificate_files(files)
        .withColumn("verdict", verify_checksum_udf("content"))
        .drop("content")
    )


def _checksum_verdict(content: str) -> str:
    try:
        record = parse_verbatim(content)
    except (ValueError, RecursionError):
        return "unreadable"
    match record:
        case {"metric": Member(value=str()), "gates": Member(value=list())}:
            return "valid" if has_valid_checksum(record) else "altered"
    return "unreadable"


def _filter_certificate_files(files: DataFrame) -> DataFrame:
    return files.filter(
        f"startswith(file_name, '{_PREFIX}') AND endswith(file_name, '{_SUFFIX}')"
    )


def _members(parsed_df: DataFrame) -> DataFrame:
    return (
        parsed_df.filter("certificate IS NOT NULL")
        .select("*", "certificate.*")
        .drop("certificate", "content")
    )
