import hashlib
import json
from datetime import date

import pytest

from tallyseal.certification.certificates import certify_registry, with_verdicts
from tallyseal.certification.diagnosis import diagnose_variance
from tallyseal.certification.gates import with_reconciled_gate
from tallyseal.certification.team_runs import (
    CertificateStore,
    certify_runs,
    find_unmatched_names_by_run,
)
from tallyseal.functions.canonical_json import (
    canonical_text,
    parse_verbatim,
    with_checksum,
)
from tallyseal.settings import DEFAULT_LIMITS
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT
from tallyseal.sources.tables import TableFolder
from tests.support import collect_sorted_rows, table

NAN, INF = float("nan"), float("inf")
FRESH_FACT_DATES = {USAGE_FACT: "2026-03-29", REVENUE_FACT: "2026-02-28"}


def certified(
    spark, latest_dates=FRESH_FACT_DATES, defined=("dau", "wau"), wau=5.0, source=None
):
    """Return the `dau` and `wau` certificates as of 2026-03-31. Override a default to vary one input at a time."""
    registry_df = table(
        spark,
        "metric_registry",
        ("dau", "us", "day", "count", "f"),
        ("wau", "us", "week", "count", "f"),
    )
    certificates_df = certify_registry(
        (
            registry_df.selectExpr("*", f"'{source}' AS source_name")
            if source
            else registry_df
        ),
        defined,
        table(
            spark, "metric string, semantic_value double", ("dau", 9.0), ("wau", wau)
        ),
        table(
            spark, "metric string, reference_value double", ("dau", 9.0), ("wau", 5.0)
        ),
        table(spark, "cert_freshness", *latest_dates.items()),
        as_of=date(2026, 3, 31),
    )
    return with_verdicts(certificates_df).orderBy("metric").collect()


def test_reconciles_counts_exactly_and_other_kinds_within_tolerance(spark):
    cases = [
        ("count", 100.0, 100.0, "PASS"),
        ("count", 1000001.0, 1000000.0, "FAIL"),
        ("count", INF, INF, "PASS"),
        ("count", NAN, NAN, "FAIL"),
        ("revenue", 1000.00001, 1000.0, "PASS"),
        ("revenue", -1000.05, -1000.0, "PASS"),
        ("revenue", 1100.0, 1000.0, "FAIL"),
        ("revenue", 0.00005, 0.0, "PASS"),
        ("revenue", INF, INF, "FAIL"),
        ("revenue", None, 1000.0, "SKIP"),
    ]
    cases_df = table(
        spark,
        "kind string, semantic_value double, reference_value double, expected string",
        *cases,
    )
    assert (
        with_reconciled_gate(cases_df, DEFAULT_LIMITS)
        .filter("NOT reconciled.status <=> expected")
        .collect()
        == []
    )


def test_metrics_that_pass_all_gates_are_certified_with_stable_checksum(spark):
    dau, wau = certified(spark)
    assert dau.certified and wau.certified and dau.variance_pct == 0
    assert [gate.name for gate in dau.gates] == ["governed", "fresh", "reconciled"]

    unchanged_dau, changed_wau = certified(spark, wau=5.5)
    assert (
        unchanged_dau.checksum == dau.checksum and changed_wau.checksum != wau.checksum
    )
    assert (
        changed_wau.reconciled,
        changed_wau.variance_pct,
        changed_wau.certified,
    ) == ("FAIL", 10.0, False)
    assert "+10.0000%" in changed_wau.gates[2].detail


def test_unmatched_names_fail_all_metrics_and_are_reported(spark):
    for certificate in certified(spark, defined=("dau", "stray", "extra")):
        assert (certificate.governed, certificate.certified) == ("FAIL", False)
        assert (
            certificate.gates[0].detail
            == "1 not defined: wau; 2 not registered: extra,stray"
        )


@pytest.mark.parametrize(
    ("latest", "source", "statuses"),
    [
        ({**FRESH_FACT_DATES, USAGE_FACT: "2026-03-28"}, None, ["FAIL", "PASS"]),
        ({**FRESH_FACT_DATES, USAGE_FACT: "2026-03-28"}, USAGE_FACT, ["FAIL", "FAIL"]),
        ({**FRESH_FACT_DATES, REVENUE_FACT: "2026-02-27"}, None, ["PASS", "FAIL"]),
        ({USAGE_FACT: None}, None, ["FAIL", "SKIP"]),
    ],
)
def test_freshness_source_is_inferred_from_grain_unless_declared(
    spark, latest, source, statuses
):
    actual = [
        (row.fresh, row.certified) for row in certified(spark, latest, source=source)
    ]
    assert actual == [(status, status == "PASS") for status in statuses]


def test_checksum_matches_sha256_of_key_sorted_json(spark):
    schema = "z string, a array<struct<y: double, b: string>>, m struct<k: int>"
    record = {
        "z": 'commas, colons: "quotes" and \\',
        "a": [{"y": 1.5, "b": None}],
        "m": None,
    }
    expected = hashlib.sha256(json.dumps(record, sort_keys=True).encode()).hexdigest()
    assert collect_sorted_rows(
        with_checksum(table(spark, schema, list(record.values()))), "checksum"
    ) == [(expected,)]


def test_diagnose_variance_classifies_cause_and_reports_values(spark):
    totals = [
        ("a", 11000.0, 10000.0, 1000.0),
        ("b", 301.0, 100.0),
        ("c", 103.0, 100.0),
        ("d", None, 100.0),
    ]
    schema = "metric string, semantic_value double, reference_value double, refund_total double"
    findings = diagnose_variance(table(spark, schema, *totals)).collect()
    assert [(row.cause, row.confidence, row.factor) for row in findings] == [
        ("refunds_not_subtracted", "high", None),
        ("wrong_grain_or_missing_distinct", "medium", 3.0),
        ("unclassified", "low", None),
        ("unclassified", "low", None),
    ]
    for finding, expected_text in zip(
        findings, ["1,000.00", "3 times", "103.0", "100.0"], strict=True
    ):
        assert (
            finding.explanation.startswith(finding.metric)
            and expected_text in finding.explanation
        )


def test_certificate_store_round_trips_with_valid_checksums_and_supports_lookup(
    spark, odd_dir, tmp_path
):
    inputs = TableFolder(spark, odd_dir)
    store = CertificateStore(spark, str(tmp_path))
    runs_df = inputs["cert_runs"]
    readings_df = inputs["metric_readings"]
    definitions_df = inputs["metric_definitions"]
    store.issue(runs_df, readings_df, definitions_df)

    expected_df = certify_runs(
        runs_df,
        readings_df.repartition(5),
        find_unmatched_names_by_run(readings_df, definitions_df.repartition(3)),
    )
    assert sorted(map(repr, store.read().collect())) == sorted(
        map(repr, expected_df.collect())
    )
    assert collect_sorted_rows(
        store.read(run_id=8, metric="m3"), "run_id", "metric"
    ) == [(8, "m3")]

    lines = [
        line
        for path in tmp_path.rglob("part-*.json")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert len(lines) == expected_df.count()
    for line in lines:
        assert (
            hashlib.sha256(canonical_text(parse_verbatim(line)).encode()).hexdigest()
            == json.loads(line)["checksum"]
        )


def test_all_unmatched_names_are_stored_and_affect_checksum(spark, tmp_path):
    names_by_run = {1: ("m", "a", "y"), 2: ("m", "a", "z"), 3: ("y", "a", "m")}
    store = CertificateStore(spark, str(tmp_path))
    store.issue(
        table(
            spark, "cert_runs", *((run, "team", "2026-03-31") for run in names_by_run)
        ),
        table(spark, "metric_readings", *((run, run, "m") for run in names_by_run)),
        table(
            spark,
            "metric_definitions",
            *((run, name) for run, names in names_by_run.items() for name in names),
        ),
    )
    checksums = dict(collect_sorted_rows(store.read(), "run_id", "checksum"))
    details = dict(collect_sorted_rows(store.read(), "run_id", "gates[0].detail"))
    assert details[1] == details[3] != details[2] and checksums[1] != checksums[2]
    assert collect_sorted_rows(store.stray_names(2)) == [
        (2, "a", False, True),
        (2, "z", False, True),
    ]
