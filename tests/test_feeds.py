"""Tests for CSV ingestion. All malformed lines are synthetic."""

import gzip

import pytest

from tallyseal.feeds.archive import restore_files
from tallyseal.feeds.loader import load_feeds, read_registry
from tallyseal.feeds.parsing import parse_lines
from tests.support import collect_sorted_rows, session_settings, table

HEADER = "user_id,signup_date,country,acquisition_channel"


def test_malformed_lines_are_classified_by_error_type(spark):
    expected_errors = {
        '1,"a,""b"""': None,
        ",": None,
        "": "empty_line",
        '1,a"b': "broken_quoting",
        "1": "wrong_field_count",
        "1,a,b": "wrong_field_count",
        "1e3,a": "bad_value",
        "9223372036854775808,a": "bad_value",
    }
    lines_df = table(spark, "line_text string", *([line] for line in expected_errors))
    parsed_df = parse_lines(lines_df, {"n": "bigint", "text": "string"})
    assert (
        dict(collect_sorted_rows(parsed_df, "line_text", "problem")) == expected_errors
    )
    assert collect_sorted_rows(parsed_df.filter("problem IS NULL"), "n", "text") == [
        (None, None),
        (1, 'a,"b"'),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    line_df = spark.sql(
        """SELECT concat('"', repeat('a,""', 200000), '"') AS line_text"""
    )
    assert collect_sorted_rows(
        parse_lines(line_df, {"text": "string"}), "length(text)", "problem"
    ) == [(600_000, None)]


def test_loads_plain_nested_and_compressed_files_idempotently(spark, tmp_path):
    csv_dir = tmp_path / "csv in"
    (csv_dir / "refunds").mkdir(parents=True)
    (csv_dir / "users.csv").write_bytes(
        f"{HEADER}\r\n1,2026-01-01,NZ,\r\n\r\nnonsense\r\n".encode()
    )
    (csv_dir / "refunds" / "jan.csv.gz").write_bytes(
        gzip.compress(b"any header\n5,6,2026-01-01,1.50")
    )
    (csv_dir / "invoices.csv").write_text("id\n1\n")

    for _ in range(2):
        loaded = load_feeds(spark, str(csv_dir), str(tmp_path / "tables"))
    assert collect_sorted_rows(loaded["users"]) == [(1, "2026-01-01", "NZ", None, None)]
    assert collect_sorted_rows(loaded["refunds"]) == [(5, 6, "2026-01-01", 1.5, None)]
    assert collect_sorted_rows(loaded["usage_events"]) == []
    assert collect_sorted_rows(loaded["rejected_lines"]) == [
        ("invoices", "invoices.csv", "1", "unknown_feed"),
        ("users", "users.csv", "nonsense", "wrong_field_count"),
    ]
    assert collect_sorted_rows(loaded["load_report"]) == [
        ("invoices", "invoices.csv", 0, 1, 0, 0),
        ("refunds", "jan.csv.gz", 1, 0, 0, 0),
        ("users", "users.csv", 1, 1, 1, 1),
    ]


def test_only_header_is_dropped_across_part_files_and_input_splits(spark, tmp_path):
    lines = [HEADER, *(f"{n},2026-01-01,NZ,ads" for n in range(300))]
    archive_df = table(
        spark,
        "feed_lines",
        *((n, "users", "big.csv", n, text) for n, text in enumerate(lines, 1)),
    )
    restore_files(archive_df, str(tmp_path / "csv"), lines_per_part=120)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded = load_feeds(spark, str(tmp_path / "csv"), str(tmp_path / "tables"))
    assert collect_sorted_rows(loaded["users"], "user_id") == [(n,) for n in range(300)]
    assert collect_sorted_rows(loaded["load_report"]) == [
        ("users", "big.csv", 300, 0, 0, 0)
    ]


def test_missing_input_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_feeds(spark, str(tmp_path / "nowhere"), str(tmp_path / "tables"))


def test_reads_registry_from_csv(spark, tmp_path):
    path = tmp_path / "registry.csv"
    path.write_text(
        'metric,owner,grain,kind,definition_file\ndau,"insight, east",day,count,usage.py\n'
    )
    assert collect_sorted_rows(read_registry(spark, str(path))) == [
        ("dau", "insight, east", "day", "count", "usage.py")
    ]
