"""Test that an evidence folder holds only one certification's output, even after earlier or interrupted runs."""

from pathlib import Path

import pytest

from tallyseal.evidence.folder import (
    CERTIFICATES,
    SCORECARD,
    EvidenceFolder,
    IncompleteEvidence,
)
from tallyseal.evidence.manifests import MANIFEST
from tallyseal.metrics.saas import inject_refund_bug
from tallyseal.plans.by_period import certify_periods
from tallyseal.plans.certify import certify_warehouse
from tallyseal.plans.daily import DailyRun
from tallyseal.plans.drills import SimulatedCrash
from tallyseal.settings import DEFAULT_PERIOD
from tallyseal.sources.storage import Storage
from tallyseal.sources.tables import TableFolder
from tests.support import collect_sorted_rows

AS_OF = DEFAULT_PERIOD.as_of


@pytest.fixture(scope="module")
def run(spark, clean_dir, tmp_path_factory):
    inputs = TableFolder(spark, clean_dir)
    daily_run = DailyRun(
        spark,
        inputs,
        inputs["metric_registry"],
        str(tmp_path_factory.mktemp("run")),
        DEFAULT_PERIOD,
    )
    daily_run.run_stage("build")
    daily_run.run_stage("test")
    return daily_run


@pytest.fixture(scope="module")
def by_period(run):
    """Certify by period and return the certificates and periods. The evidence remains in the run's folder."""
    certificates = certify_periods(run.warehouse, run.registry, run.evidence, AS_OF)
    return (
        certificates,
        TableFolder(run.spark, run.evidence.path)["periods"].checkpoint(),
    )


@pytest.fixture
def sealed(spark, by_period, tmp_path):
    evidence = EvidenceFolder(spark, f"{tmp_path}/evidence")
    evidence.replace(*by_period)
    evidence.pack()
    return evidence


def get_manifest_sections(evidence):
    return {
        name.partition("/")[0]
        for (name,) in collect_sorted_rows(evidence.manifest(), "file_name")
    }


def test_manifest_excludes_artifacts_from_previous_certification(run, sealed):
    assert get_manifest_sections(sealed) == {CERTIFICATES, SCORECARD, "periods.parquet"}
    Path(sealed.path, "notes.txt").write_text("added by hand")

    certify_warehouse(
        run.warehouse, run.registry.limit(3), sealed, AS_OF, inject_refund_bug()
    )
    assert not sealed.has(MANIFEST)
    sealed.pack()

    assert get_manifest_sections(sealed) == {CERTIFICATES, SCORECARD, "notes.txt"}
    assert sealed.certificates().count() == 3


def test_withdrawn_evidence_is_archived_intact_and_passes_audit(
    spark, by_period, sealed
):
    sealed.replace(by_period[0])
    (archive_dir,) = Path(f"{sealed.path}.withdrawn").iterdir()
    archived_evidence = EvidenceFolder(spark, str(archive_dir))
    assert get_manifest_sections(archived_evidence) == {
        CERTIFICATES,
        SCORECARD,
        "periods.parquet",
    }
    assert set(collect_sorted_rows(archived_evidence.audit(), "verdict")) == {
        ("intact",)
    }


def test_daily_run_also_withdraws_periods_table(run, by_period):
    assert run.evidence.has("periods.parquet")
    assert [result.status for result in run.run()] == ["success"] * 4
    assert get_manifest_sections(run.evidence) == {CERTIFICATES, SCORECARD}
    assert (
        len(list(Path(run.folder, "withdrawn").glob("*/evidence/periods.parquet"))) == 1
    )


@pytest.mark.parametrize("last_written", ["periods", CERTIFICATES])
def test_partially_written_evidence_cannot_be_packed(by_period, sealed, last_written):
    def crash_after_write(artifact):
        if artifact == last_written:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        sealed.replace(*by_period, on_stored=crash_after_write)
    assert not sealed.has(MANIFEST)
    with pytest.raises(IncompleteEvidence):
        sealed.pack()


def test_partially_withdrawn_evidence_cannot_be_packed(by_period, sealed, monkeypatch):
    original_move_into = Storage.move_into

    def crash_on_periods_move(storage, source, folder):
        if source.endswith("periods.parquet"):
            raise SimulatedCrash
        original_move_into(storage, source, folder)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Storage, "move_into", crash_on_periods_move)
        sealed.replace(by_period[0])
    with pytest.raises(IncompleteEvidence):
        sealed.pack()

    sealed.replace(by_period[0])
    sealed.pack()
    assert get_manifest_sections(sealed) == {CERTIFICATES, SCORECARD}
