"""Checksums over canonical JSON.

A record's canonical form is a single line with members sorted by key at every level, a space after each comma
and colon, nulls retained, and number and string literals exactly as in the stored file. The checksum is the
SHA-256 of that text. It detects edits to a record, but it is unkeyed and therefore not a signature.
"""

import hashlib
import json
import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace, sha2, to_json
from pyspark.sql.types import ArrayType, DataType, StructType

KEEP_NULLS = {"ignoreNullFields": "false"}

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ESCAPE_PATTERN = re.compile(r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})')


class Member(NamedTuple):
    """A parsed JSON object member: its raw key as written in the file, and its value."""

    spelling: str
    value: object


def with_checksum(records: DataFrame) -> DataFrame:
    """Add a ``checksum`` over all other columns, using Spark's JSON serialization. Maps are not supported."""
    payload = records.drop("checksum")
    compact_json = to_json(expr(_sorted_struct_expr("", payload.schema)), KEEP_NULLS)
    canonical_json = regexp_replace(
        compact_json, rf'\G(?:{_STRING_PATTERN}|[^",:])*+[,:]', "$0 "
    )
    return payload.withColumn("checksum", sha2(canonical_json, 256))


def parse_verbatim(text: str) -> object:
    """Parse JSON, preserving literals: strings stay escaped, numbers become bytes, members are keyed by decoded name.

    Escape sequences are double-escaped first, so the standard parser returns them unchanged.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        _ESCAPE_PATTERN.sub(lambda escape: json.dumps(escape[0])[1:-1], text),
        object_pairs_hook=lambda pairs: {
            _unescape(name): Member(name, value) for name, value in pairs
        },
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=reject_constant,
    )


def canonical_text(record: dict[str, Member]) -> str:
    """Serialize an object from :func:`parse_verbatim` to canonical JSON, excluding its top-level ``checksum``."""
    return _serialize(
        {name: member for name, member in record.items() if name != "checksum"}
    )


def has_valid_checksum(record: dict[str, Member]) -> bool:
    stored = record["checksum"].value if "checksum" in record else None
    return (
        isinstance(stored, str)
        and _unescape(stored)
        == hashlib.sha256(canonical_text(record).encode()).hexdigest()
    )


def _serialize(value: object) -> str:
    match value:
        case str():
            return f'"{value}"'
        case bytes():
            return value.decode()
        case list():
            return f"[{', '.join(map(_serialize, value))}]"
        case dict():
            members = (
                f'"{member.spelling}": {_serialize(member.value)}'
                for _, member in sorted(value.items())
            )
            return f"{{{', '.join(members)}}}"
    return json.dumps(value)


def _unescape(raw_text: str) -> str:
    return json.loads(f'"{raw_text}"') if "\\" in raw_text else raw_text


def _sorted_struct_expr(prefix: str, schema: StructType) -> str:
    fields = (
        f"{_sorted_value_expr(f'{prefix}`{name}`', schema[name].dataType)} AS `{name}`"
        for name in sorted(schema.names)
    )
    return f"struct({', '.join(fields)})"


def _sorted_value_expr(value: str, dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        return f"if({value} IS NULL, NULL, {_sorted_struct_expr(f'{value}.', dtype)})"
    if isinstance(dtype, ArrayType):
        return f"transform({value}, _item -> {_sorted_value_expr('_item', dtype.elementType)})"
    return value
