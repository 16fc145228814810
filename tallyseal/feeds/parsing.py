"""Strict parsing of CSV lines into typed columns.

Spark's CSV reader repairs malformed quoting and accepts ``1e3``, ``+5`` or ``2026-1-5``. Certified metrics should
not depend on lenient parsing, so each line is validated against its feed's exact format instead.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from tallyseal.operators.projection import with_column_no_pushdown

# Matches a quoted field (quotes are escaped by doubling) or an unquoted one. Possessive quantifiers prevent
# backtracking, which keeps matching linear and stack depth constant for fields of any length.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_LINE_PATTERN = f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"

# Accepted format for each data type.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def parse_lines(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse ``line_text`` into the typed ``fields`` and add a ``problem`` column that is null for valid lines.

    Empty fields become null, and strings are preserved as is. ``problem`` is ``empty_line``, ``broken_quoting``,
    ``wrong_field_count`` or ``bad_value`` for invalid lines, whose field values are undefined.
    """
    line = col("line_text")
    is_well_formed = _full_match(
        line, ",".join(_field_pattern(dtype) for dtype in fields.values())
    )
    tokens = when(
        line.contains('"'),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1),
    )
    tokenized = with_column_no_pushdown(
        lines, "_tokens", when(is_well_formed, tokens.otherwise(split(line, ",")))
    )

    cast_exprs = [
        f"try_cast({_unquote(f'_tokens[{i}]')} AS {dtype}) AS {name}"
        for i, (name, dtype) in enumerate(fields.items())
    ]
    typed = with_column_no_pushdown(
        tokenized, "_row", expr(f"struct({', '.join(cast_exprs)})")
    )

    # A value can match the format and still fail the cast, e.g. February 30 or a 20-digit ID.
    cast_checks = [
        f"""(_row.{name} IS NOT NULL OR _tokens[{i}] IN ('', '""'))"""
        for i, name in enumerate(fields)
    ]
    problem = (
        when(expr(" AND ".join(cast_checks)), None)
        .when(line == "", "empty_line")
        .when(~_full_match(line, _CSV_LINE_PATTERN), "broken_quoting")
        .when(
            ~_full_match(line, ",".join([_CSV_FIELD_PATTERN] * len(fields))),
            "wrong_field_count",
        )
        .otherwise("bad_value")
    )
    return typed.select(*lines.columns, "_row.*", problem.alias("problem"))


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, keeping empty ones as empty strings. Return null for malformed quoting."""
    tokens = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    unquoted = transform(
        tokens,
        lambda token: regexp_replace(regexp_replace(token, r'\A"|"\z', ""), '""', '"'),
    )
    return when(~line.contains('"'), split(line, ",")).when(
        _full_match(line, _CSV_LINE_PATTERN), unquoted
    )


def has_invalid_format(field: Column, dtype: Column) -> Column:
    """Return whether an unquoted field is non-empty and invalid for the type named by ``dtype``."""
    invalid = lit(False)
    for name, pattern in _TYPE_PATTERNS.items():
        invalid = when(
            dtype == name, ~_full_match(field, pattern) | field.try_cast(name).isNull()
        ).otherwise(invalid)
    return (field != "") & invalid


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _field_pattern(dtype: str) -> str:
    return (
        _CSV_FIELD_PATTERN
        if dtype == "string"
        else f'(?:{_TYPE_PATTERNS[dtype]}|"(?:{_TYPE_PATTERNS[dtype]})?")?'
    )


def _unquote(token: str) -> str:
    inner = f"""replace(substr({token}, 2, length({token}) - 2), '""', '"')"""
    return f"""CASE WHEN {token} IN ('', '""') THEN NULL WHEN startswith({token}, '"') THEN {inner} ELSE {token} END"""
