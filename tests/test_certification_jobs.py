"""End-to-end certification job tests on small tables, each with one injected fault."""

import json
from datetime import date, datetime

import pytest

from tallyseal.certification.certificates import with_verdicts
from tallyseal.evidence.folder import EvidenceFolder
from tallyseal.metrics.saas import SAAS_CATALOG
from tallyseal.plans.by_period import certify_periods
from tallyseal.plans.certify import certify_warehouse
from tallyseal.plans.queries import certify_from_csv, daily_run_series
from tallyseal.sources.schemas import FEED_FIELDS
from tallyseal.sources.tables import TableFolder
from tallyseal.warehouse.models import create_models
from tests.clean_tables import CLEAN_TABLES
from tests.odd_tables import REGISTRY
from tests.support import collect_sorted_rows, write_tables


def test_offsetting_errors_pass_in_total_but_fail_by_period(spark, clean_dir, tmp_path):
    shifted_catalog = SAAS_CATALOG.override(
        "net_revenue", expr="net_amount + 2 - month(month_start)"
    )
    models = create_models(spark, clean_dir)
    certify_args = (
        models,
        models["metric_registry"],
        EvidenceFolder(spark, str(tmp_path)),
        date(2026, 3, 31),
        shifted_catalog,
    )

    def is_certified(certificates):
        return (
            with_verdicts(certificates).filter("metric = 'net_mrr'").first().certified
        )

    assert is_certified(certify_warehouse(*certify_args)) and not is_certified(
        certify_periods(*certify_args)
    )
    (certificate_path,) = tmp_path.rglob("metric_certificate_net_mrr.json")
    assert (
        json.loads(certificate_path.read_text())["failed_periods"]
        == "2026-01-01,2026-03-01"
    )
    assert (
        collect_sorted_rows(certify_args[2].verify_certificates(), "verdict")
        == [("valid",)] * 8
    )
    assert collect_sorted_rows(
        TableFolder(spark, str(tmp_path))["periods"].filter("metric = 'net_mrr'")
    ) == [
        ("net_mrr", "2026-01-01", 43.5, 41.5, "FAIL"),
        ("net_mrr", "2026-02-01", 24.0, 24.0, "PASS"),
        ("net_mrr", "2026-03-01", 46.0, 48.0, "FAIL"),
    ]


@pytest.mark.parametrize(
    ("digits", "outcome"), [(20, ("1.0E20", "PASS")), (40, ("NaN", "FAIL"))]
)
def test_extreme_amount_does_not_abort_certification(spark, tmp_path, digits, outcome):
    lines = [
        ",".join(FEED_FIELDS["subscriptions"]),
        "1,1,pro,2026-02-01,24",
        f"2,1,pro,2026-03-01,{'9' * digits}.00",
    ]
    archive_rows = [
        (line_number, "subscriptions", "a.csv", line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]
    verdicts_df = certify_from_csv(
        spark,
        write_tables(
            tmp_path, {"feed_lines": archive_rows, "metric_registry": REGISTRY}
        ),
    )
    assert verdicts_df.count() == 8
    assert collect_sorted_rows(
        verdicts_df.filter("metric = 'net_mrr'"), "string(semantic_value)", "reconciled"
    ) == [outcome]


def test_each_daily_run_retains_only_its_own_evidence(spark, tmp_path):
    feeds = {
        name: [(*row[:-1], datetime(2026, 1, 1)) for row in CLEAN_TABLES[name]]
        for name in FEED_FIELDS
    }
    # The February 9 event arrives an hour after the next morning's run, so that run sees stale data.
    feeds["usage_events"] = [
        (1, 1, datetime(2026, 1, 5), "sync", 1, datetime(2026, 1, 6)),
        (2, 1, datetime(2026, 2, 5), "sync", 1, datetime(2026, 2, 6, 6)),
        (3, 1, datetime(2026, 2, 9), "sync", 1, datetime(2026, 2, 10, 7)),
        (4, 1, datetime(2026, 3, 31), "sync", 1, datetime(2026, 4, 1)),
    ]
    series_df = daily_run_series(spark, write_tables(tmp_path, CLEAN_TABLES | feeds))

    assert series_df.count() == 32
    assert collect_sorted_rows(series_df.filter("metric IN ('dau', 'net_mrr')")) == [
        ("2026-02-05", "dau", None, 2.0, 2.0, True, True, True, False),
        ("2026-02-05", "net_mrr", None, 113.5, 113.5, True, True, True, False),
        ("2026-02-09", "dau", "test", None, None, None, False, False, False),
        ("2026-02-09", "net_mrr", "test", None, None, None, False, False, False),
        ("2026-02-10", "dau", None, 3.0, 3.0, True, True, True, False),
        ("2026-02-10", "net_mrr", None, 113.5, 113.5, True, True, True, False),
        ("2026-03-31", "dau", "certify", 4.0, 4.0, True, True, False, False),
        ("2026-03-31", "net_mrr", "certify", 144.0, 113.5, False, True, False, True),
    ]
