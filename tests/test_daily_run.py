import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tallyseal.evidence.manifests import MANIFEST
from tallyseal.metrics.saas import inject_refund_bug
from tallyseal.plans.daily import DailyRun, StageNotReady
from tallyseal.plans.drills import SimulatedCrash
from tallyseal.settings import DEFAULT_PERIOD
from tallyseal.sources.tables import TableFolder
from tests.support import collect_sorted_rows

ALL_PASSED = [
    ("build", "success", 18, 0),
    ("test", "success", 29, 0),
    ("certify", "success", 8, 0),
    ("pack", "success", 8, 0),
]


@pytest.fixture(scope="module")
def run(spark, clean_dir, tmp_path_factory):
    """Return a run with the build and test stages complete. Each test restarts from the certify stage."""
    inputs = TableFolder(spark, clean_dir)
    output_dir = str(tmp_path_factory.mktemp("daily"))
    daily_run = DailyRun(
        spark,
        inputs,
        inputs["metric_registry"],
        output_dir,
        DEFAULT_PERIOD,
        retry_delay_seconds=0,
    )
    assert [daily_run.run_stage("build"), daily_run.run_stage("test")] == ALL_PASSED[:2]
    return daily_run


def make_failing_listener(*errors):
    """Return a listener that raises the given errors, one per call, and the list that records its calls."""
    pending_errors, calls = list(errors), []

    def listener(artifact):
        calls.append(artifact)
        if pending_errors:
            raise pending_errors.pop(0)

    return listener, calls


def test_interrupted_run_cannot_be_packed_and_resumes_with_identical_evidence(run):
    run.run_stage("certify")
    run.run_stage("pack")
    manifest_path = Path(run.evidence.path, MANIFEST)
    original_manifest = manifest_path.read_text()
    original_part_files = set(Path(run.warehouse.folder).rglob("part-*"))

    crash_listener, _ = make_failing_listener(SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        replace(
            run, catalog=inject_refund_bug(), on_evidence_stored=crash_listener
        ).run_stage("certify")
    with pytest.raises(StageNotReady):
        run.run_stage("pack")

    assert run.run() == ALL_PASSED
    assert manifest_path.read_text() == original_manifest
    assert set(Path(run.warehouse.folder).rglob("part-*")) == original_part_files


def test_failed_gate_alerts_owner_and_is_not_retried(run):
    listener, calls = make_failing_listener()
    result = replace(
        run, catalog=inject_refund_bug(), on_evidence_stored=listener
    ).run_stage("certify")

    assert result == ("certify", "failed", 8, 2)
    assert calls == ["certificates", "scorecard.md"]
    assert collect_sorted_rows(TableFolder(run.spark, run.folder)["alerts"]) == [
        ("net_mrr", "billing", "2026-03-31", "FAILED", "reconciled"),
        ("net_revenue_mom", "billing", "2026-03-31", "FAILED", "reconciled"),
    ]
    scorecard = Path(run.evidence.path, "scorecard.md").read_text().splitlines()
    assert scorecard[4:12] == sorted(scorecard[4:12])
    assert scorecard[6].startswith("| net_mrr | billing | FAILED | +26.8722% | ")
    assert scorecard[-1] == "Certified: 6 of 8"
    with pytest.raises(StageNotReady):
        run.run_stage("pack")


def test_stage_error_is_raised_after_two_retries(run):
    listener, calls = make_failing_listener(*[OSError("storage is away")] * 3)
    with pytest.raises(OSError, match="storage is away"):
        replace(run, on_evidence_stored=listener).run_stage("certify")
    assert len(calls) == 3


def test_retry_writes_valid_certificates_and_tampering_is_detected(run):
    assert (
        replace(run, on_evidence_stored=make_failing_listener(OSError())[0]).run_stage(
            "certify"
        )
        == ALL_PASSED[2]
    )

    (path,) = Path(run.evidence.path).rglob("metric_certificate_dau.json")
    path.write_text(
        json.dumps({**json.loads(path.read_text()), "owner": "someone else"})
    )
    verdicts = dict(collect_sorted_rows(run.evidence.verify_certificates()))
    assert verdicts.pop(str(path.relative_to(run.evidence.path))) == "altered"
    assert list(verdicts.values()) == ["valid"] * 7


def test_finished_stages_are_scoped_to_as_of_date(run):
    next_day_run = replace(run, period=replace(DEFAULT_PERIOD, as_of=date(2026, 4, 1)))
    assert run.finished_stages() and not next_day_run.finished_stages()
