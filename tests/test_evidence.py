"""Tests for sealing and auditing evidence. All tampered and malformed files are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyseal.evidence.certificate_files import (
    import_certificates,
    readable_certificates,
    verify_checksums,
)
from tallyseal.evidence.folder import EvidenceFolder
from tallyseal.evidence.manifests import MANIFEST, ManifestStore, audit_bundles
from tallyseal.evidence.queries import verify_certificate_checksums
from tallyseal.functions.canonical_json import canonical_text, parse_verbatim
from tallyseal.sources.tables import TableFolder
from tests.odd_tables import serialize_certificate
from tests.support import collect_sorted_rows, run_sql, session_settings, table

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda values: st.lists(values, max_size=3)
    | st.dictionaries(st.text() | st.just("checksum"), values, max_size=3),
)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@settings(database=None, deadline=None, derandomize=True)
@given(JSON_VALUES, st.sampled_from([None, 2]), st.booleans())
def test_canonical_text_matches_json_dumps_with_sorted_keys(
    value, indent, ensure_ascii
):
    serialized = json.dumps(
        {"z": value, "checksum": "x", "a": [value]},
        indent=indent,
        ensure_ascii=ensure_ascii,
    )
    expected = json.dumps(
        {"z": value, "a": [value]}, sort_keys=True, ensure_ascii=ensure_ascii
    )
    assert canonical_text(parse_verbatim(serialized)) == expected


def test_canonical_text_preserves_number_literals_and_escapes():
    record = parse_verbatim('{"b":1.50E+2,"\\u0061":"\\u00E9\\/"}')
    assert canonical_text(record) == '{"\\u0061": "\\u00E9\\/", "b": 1.50E+2}'


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_checksum_verdicts_match_reference_implementation(request, spark, tables):
    def compute_expected_verdict(content):
        try:
            record = json.loads(content)
        except ValueError:
            return "unreadable"
        match record:
            case {"metric": str(), "gates": list()}:
                stored_checksum = record.pop("checksum", None)
                return (
                    "valid"
                    if stored_checksum
                    == sha256(json.dumps(record, sort_keys=True).encode())
                    else "altered"
                )
        return "unreadable"

    data_dir = request.getfixturevalue(tables)
    certificate_filter = "file_name GLOB 'metric_certificate_*.json'"
    _, files = run_sql(
        data_dir,
        f"SELECT file_id, bundle_id, content FROM evidence_files WHERE {certificate_filter}",
    )
    expected = sorted(
        (file_id, bundle_id, compute_expected_verdict(content))
        for file_id, bundle_id, content in files
    )
    assert {row[2] for row in expected} == {"valid", "altered", "unreadable"}
    assert (
        collect_sorted_rows(verify_certificate_checksums(spark, data_dir)) == expected
    )


def test_both_readers_keep_last_duplicate_key_and_reject_same_files(spark):
    valid_json = serialize_certificate(
        {
            "metric": "dau",
            "owner": "last",
            "gates": [{"name": "fresh", "status": "FAIL"}],
        }
    )
    duplicate_key_json = valid_json.replace(
        '{"metric"', '{"owner": "first", "metric"'
    ).replace('{"name"', '{"status": "PASS", "name"')
    malformed = [
        f"{valid_json} x",
        f"{valid_json}, {valid_json}",
        f"[{valid_json}]",
        valid_json.replace("last", "\\q"),
        valid_json.replace('"', "'"),
    ]
    malformed += [
        '{"metric": 1, "gates": []}',
        '{"metric": "m", "gates": "[]"}',
        '{"metric": "m", "gates": [], "x": NaN}',
    ]
    rows = (
        (file_id, 1, "t", "metric_certificate_a.json", text)
        for file_id, text in enumerate([duplicate_key_json, *malformed])
    )
    files_df = table(spark, "evidence_files", *rows)

    assert collect_sorted_rows(
        readable_certificates(files_df), "file_id", "owner", "gates[0].status"
    ) == [(0, "last", "FAIL")]
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(
            verify_checksums(files_df), "file_id", "verdict"
        )
    ]
    assert verdicts == ["valid"] + ["unreadable"] * len(malformed)


def test_unreadable_certificates_are_quarantined_unchanged(spark, tmp_path):
    valid_json = serialize_certificate({"metric": "dau", "gates": []})
    files = [
        (1, 1, "t", "metric_certificate_a.json", valid_json),
        (2, 1, "t", "metric_certificate_b.json", valid_json[:-1]),
    ]
    output = TableFolder(spark, str(tmp_path))
    import_certificates(
        table(spark, "evidence_files", *files, (3, 1, "t", "notes.txt", "{")), output
    )
    assert collect_sorted_rows(
        output["archived_certificates"], "file_id", "metric"
    ) == [(1, "dau")]
    assert collect_sorted_rows(output["unreadable_certificates"]) == [files[1]]


def test_manifest_includes_empty_and_underscore_files_and_audit_detects_changes(
    spark, tmp_path
):
    packed_files = {
        "_done": b"yes",
        "a b+c%.txt": b"one",
        "empty": b"",
        "sub/_x/y": b"deep",
        "sub/z[1].bin": b"\xff\x00",
    }
    for name, content in {
        **packed_files,
        ".lock": b"1",
        f"old_{MANIFEST}": b"1",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    evidence = EvidenceFolder(spark, str(tmp_path))

    expected = "".join(
        f"{sha256(packed_files[name])}  {name}\n" for name in sorted(packed_files)
    )
    for _ in range(2):
        evidence.pack()
        assert (tmp_path / MANIFEST).read_text() == expected

    (tmp_path / "a b+c%.txt").write_bytes(b"One")
    (tmp_path / "empty").rename(tmp_path / "new")
    mismatches_df = evidence.audit().filter("verdict != 'intact'")
    assert collect_sorted_rows(mismatches_df) == [
        ("a b+c%.txt", "changed"),
        ("empty", "missing"),
        ("new", "unlisted"),
    ]


def test_empty_folder_manifest_is_single_newline(spark, tmp_path):
    EvidenceFolder(spark, str(tmp_path)).pack()
    assert (tmp_path / MANIFEST).read_text() == "\n"


def test_bundle_is_sealed_once_so_later_changes_are_detected(spark, tmp_path):
    store = ManifestStore(spark, str(tmp_path))
    store.seal(table(spark, "evidence_files", (1, 1, "t", "a.txt", "before")))
    edited_row = (1, 1, "t", "a.txt", "after")
    store.seal(table(spark, "evidence_files", edited_row, (2, 2, "t", "b.txt", "new")))

    assert collect_sorted_rows(store.read(), "bundle_id", "file_count") == [
        (1, 1),
        (2, 1),
    ]
    bundle_df = table(
        spark,
        "evidence_files",
        edited_row,
        (3, 1, "t", MANIFEST, store.read(bundle_id=1).first().manifest),
    )
    assert collect_sorted_rows(audit_bundles(bundle_df)) == [(1, "a.txt", "changed")]


def test_multi_partition_export_matches_stored_manifest(spark, tmp_path):
    store = ManifestStore(spark, str(tmp_path / "store"))
    store.seal(
        spark.range(3000).selectExpr(
            "1L AS bundle_id", "string(id) AS file_name", "string(-id) AS content"
        )
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.export(1, str(tmp_path / "parts"))

    part_files = sorted((tmp_path / "parts").glob("part-*"))
    assert len(part_files) > 1
    assert (
        "".join(part.read_text() for part in part_files)
        == store.read(1).first().manifest
    )
