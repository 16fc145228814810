"""Test queries against hand-calculated results on a small synthetic dataset.

User 1 is billed 10 in December and twice in January (20 + 5, less a refund of 4 that arrives in February), churns,
and reactivates in March with a charge of 8. User 2 is billed 12 in January, 12 less a refund of 3 in February, and 12
less a refund of 20 in March. User 9 is missing from the users table.
"""

import json
from datetime import date, datetime

import pytest

from tallyseal.queries import discover_queries
from tests.support import assert_same_rows, collect_sorted_rows, write_tables

DEC = "2025-12-01"
JAN = "2026-01-01"
FEB = "2026-02-01"
MAR = "2026-03-01"
USAGE = "fct_usage_daily"
REVENUE = "fct_subscription_revenue"
GB = 10**9

day = date.fromisoformat
at = datetime.fromisoformat


def certificate(file_id, bundle_id, metric, as_of, **status_overrides):
    gates = [
        {"name": name, "status": status_overrides.get(name, "PASS")}
        for name in ("governed", "fresh", "reconciled")
    ]
    content = json.dumps(
        {
            "metric": metric,
            "owner": f"owner {bundle_id}",
            "as_of": as_of,
            "gates": gates,
        }
    )
    return file_id, bundle_id, "team", f"metric_certificate_{file_id}.json", content


TABLES = {
    "users": [
        (1, day("2026-01-01"), "NZ", "ads", at(JAN)),
        (1, day("2026-01-01"), "AU", "ads", at(FEB)),
        (2, day("2026-01-06"), "AU", None, at(JAN)),
        (3, None, "NZ", "ads", at(JAN)),
        (None, day("2026-01-01"), "NZ", "ads", at(JAN)),
        (None, day("2026-01-01"), "NZ", "ads", at(JAN)),
    ],
    "usage_events": [
        (1, 1, at("2025-12-31 23:59:59"), "sync", 1 * GB, at("2026-01-01")),
        (2, 1, at("2026-01-05 10:00:00"), "sync", 2 * GB, at("2026-01-05 11:00")),
        (2, 1, at("2026-01-05 10:00:00"), "sync", 2 * GB, at("2026-01-09")),
        (3, 1, at("2026-01-07 23:59:59"), "sync", 1 * GB, at("2026-01-09")),
        (4, 2, at("2026-01-05 09:00:00"), "view", 3 * GB, at("2026-01-06")),
        (5, 9, at("2026-01-06 09:00:00"), "view", 4 * GB, at("2026-01-09")),
    ],
    "subscriptions": [
        (10, 1, "plus", day(DEC), 10.0, at(DEC)),
        (11, 1, "pro", day(JAN), 20.0, at("2026-01-03")),
        (12, 1, "Pro", day("2026-01-15"), 5.0, at("2026-01-15")),
        (13, 1, "plus", day(MAR), 8.0, at(MAR)),
        (21, 2, "plus", day(JAN), 12.0, at("2026-01-03")),
        (22, 2, "plus", day(FEB), 12.0, at(FEB)),
        (23, 2, "plus", day(MAR), 12.0, at(MAR)),
    ],
    "refunds": [
        (1, 11, day(JAN), 4.0, at("2026-02-03")),
        (2, 22, day(FEB), 3.0, at("2026-02-10")),
        (3, 23, day(MAR), 20.0, at("2026-03-10")),
        (4, 21, day(FEB), 1.0, at("2026-02-10")),
        (5, None, day(FEB), None, at("2026-02-10")),
    ],
    "metric_definitions": [
        (1, "base", "simple", None, "f"),
        (1, "base", "simple", [], "f"),
        (1, "hollow", "ratio", [None], "f"),
        (1, "ping", "derived", ["pong", "base"], "f"),
        (1, "pong", "derived", ["ping"], "f"),
        (1, "above", "derived", ["ping"], "f"),
        (2, "near", "derived", ["base"], "f"),
        (2, "far", "derived", ["near"], "f"),
    ],
    "evidence_files": [
        certificate(1, 1, "a", "2025-12-01", fresh="FAIL"),
        certificate(2, 2, "a", "2025-12-02"),
        certificate(3, 3, "a", "2025-12-03", reconciled="SKIP"),
        certificate(4, 5, "a", "2025-12-05", fresh="FAIL"),
        certificate(5, 5, "b", "2025-12-05"),
        certificate(6, 5, "b", "2025-12-05", governed="FAIL", fresh="FAIL"),
        certificate(7, 9, "c", None, fresh="FAIL"),
        certificate(8, 5, "c", "2025-12-05"),
    ],
}

# Maps each query name to a filter predicate followed by the expected rows.
EXPECTED = {
    # User 1's first-week event and user 2's only event both occur before signup.
    "cohort_retention": (
        "activity_week <= '2026-01-05' OR activity_week >= '2026-03-30'",
        ("2025-12-29", "2025-12-29", 0, 1, 0, 0.0),
        ("2025-12-29", "2026-01-05", 1, 1, 1, 1.0),
        ("2025-12-29", "2026-03-30", 13, 1, 0, 0.0),
        ("2026-01-05", "2026-01-05", 0, 1, 0, 0.0),
        ("2026-01-05", "2026-03-30", 12, 1, 0, 0.0),
    ),
    "signup_conversion": (
        "true",
        (JAN, "ads", 1, 1, 1, 1, 1.0),
        (JAN, None, 1, 0, 1, 0, 1.0),
    ),
    # User 2's net revenue is negative in March, which counts as churn.
    "mrr_movements": (
        "true",
        (DEC, 0.0, 10.0, 0.0, 0.0, 0.0, 0.0, 10.0, None),
        (JAN, 10.0, 12.0, 0.0, 11.0, 0.0, 0.0, 33.0, 1.0),
        (FEB, 33.0, 0.0, 0.0, 0.0, 3.0, 21.0, 9.0, 9 / 33),
        (MAR, 9.0, 0.0, 8.0, 0.0, 0.0, 9.0, 8.0, 0.0),
    ),
    "subscription_spine": (
        "user_id = 1",
        (1, DEC, 1, 10.0, 0, 1),
        (1, JAN, 2, 21.0, 1, 1),
        (1, FEB, 0, 0.0, 2, None),
        (1, MAR, 1, 8.0, 3, 2),
    ),
    "metrics_by_segment": (
        f"month_start = '{JAN}' OR month_start = '{FEB}' AND level = 'total'",
        (JAN, "both", "AU", "ads", 1, 1, 21.0, 1.0),
        (JAN, "both", "AU", None, 1, 1, 12.0, 1.0),
        (JAN, "both", None, None, 1, 0, 0.0, 0.0),
        (JAN, "country", "AU", None, 2, 2, 33.0, 1.0),
        (JAN, "country", None, None, 1, 0, 0.0, 0.0),
        (JAN, "channel", None, "ads", 1, 1, 21.0, 1.0),
        (JAN, "channel", None, None, 2, 1, 12.0, 0.5),
        (JAN, "total", None, None, 3, 2, 33.0, 2 / 3),
        (FEB, "total", None, None, 0, 1, 9.0, None),
    ),
    "revenue_by_plan": (
        f"month_start IN ('{JAN}', '{MAR}')",
        (JAN, "Pro", None, None, None, 1, 5.0, 0.0, 5.0, 0.0, 5.0),
        (JAN, "plus", "Plus", 12.0, True, 1, 12.0, 0.0, 12.0, 0.0, 12.0),
        (JAN, "pro", "Pro", 24.0, True, 1, 20.0, 4.0, 16.0, 0.2, 16.0),
        (MAR, "plus", "Plus", 12.0, True, 2, 20.0, 20.0, 0.0, 1.0, 0.0),
    ),
    "rolling_active_users": (
        "date_day IN ('2026-01-01', '2026-01-06', '2026-01-13', '2026-02-03', '2026-02-04')",
        ("2026-01-01", "2025-12-29", JAN, 0, 1, 1, 0.0),
        ("2026-01-06", "2026-01-05", JAN, 1, 3, 3, 1 / 3),
        ("2026-01-13", "2026-01-12", JAN, 0, 1, 3, 0.0),
        ("2026-02-03", "2026-02-02", FEB, 0, 0, 1, 0.0),
        ("2026-02-04", "2026-02-02", FEB, 0, 0, 0, None),
    ),
    "top_storage_users": (
        "true",
        ("2025-12-29", 1, 1, 1 * GB, 1.0),
        ("2026-01-05", 1, 9, 4 * GB, 0.4),
        ("2026-01-05", 2, 1, 3 * GB, 0.3),
        ("2026-01-05", 3, 2, 3 * GB, 0.3),
    ),
    "period_shift_diagnosis": (
        "true",
        (DEC, 10.0, 10.0, 0.0, 0.0, "none"),
        (JAN, 37.0, 33.0, 4.0, 4.0, "period_shift"),
        (FEB, 5.0, 9.0, -4.0, 0.0, "period_shift"),
        (MAR, 0.0, 0.0, 0.0, 0.0, "none"),
    ),
    "variance_by_segment": (
        f"month_start != '{FEB}'",
        (DEC, "plus", 10.0, 10.0, 0.0, None, "PASS"),
        (JAN, "Pro", 5.0, 5.0, 0.0, 0.0, "PASS"),
        (JAN, "plus", 12.0, 12.0, 0.0, 0.0, "PASS"),
        (JAN, "pro", 20.0, 16.0, 4.0, 1.0, "FAIL"),
        (MAR, "plus", 20.0, 0.0, 20.0, 1.0, "FAIL"),
    ),
    # December is outside the golden calendar, and the golden query treats the January 15 charge as a separate period.
    "parity_by_period": (
        f"metric IN ('mau', 'net_mrr') AND period_start < '{FEB}'",
        ("mau", DEC, 1.0, None, "SKIP"),
        ("mau", JAN, 3.0, 3.0, "PASS"),
        ("net_mrr", DEC, 10.0, 10.0, "PASS"),
        ("net_mrr", JAN, 33.0, 28.0, "FAIL"),
        ("net_mrr", "2026-01-15", None, 5.0, "SKIP"),
    ),
    "parity_three_way": (
        "true",
        ("dau", 5.0, 5.0, 5.0, "PASS", "PASS", True),
        ("wau", 4.0, 3.0, 4.0, "PASS", "FAIL", False),
        ("mau", 4.0, 3.0, 4.0, "PASS", "FAIL", False),
        ("storage_gb_active", 11.0, 11.0, 11.0, "PASS", "PASS", True),
        ("net_mrr", 52.0, 52.0, 52.0, "PASS", "PASS", True),
    ),
    "missing_distinct_proof": (
        "metric != 'mau'",
        ("fact_rows", "dau", 5.0, 5.0, "PASS", 1.0, "unclassified"),
        ("fact_rows", "wau", 5.0, 3.0, "FAIL", 5 / 3, "unclassified"),
        ("event_rows", "dau", 6.0, 5.0, "FAIL", 1.2, "unclassified"),
        ("event_rows", "wau", 6.0, 3.0, "FAIL", 2.0, "wrong_grain_or_missing_distinct"),
    ),
    "freshness_history": (
        "as_of IN ('2026-01-01', '2026-01-02', '2026-01-08')",
        ("2026-01-01", USAGE, "2025-12-31", 1, 1, "PASS"),
        ("2026-01-02", USAGE, "2025-12-31", 1, 2, "PASS"),
        ("2026-01-08", USAGE, "2026-01-05", 3, 3, "FAIL"),
        ("2026-01-01", REVENUE, DEC, 1, 31, "PASS"),
        ("2026-01-02", REVENUE, DEC, 1, 32, "FAIL"),
        ("2026-01-08", REVENUE, JAN, 3, 7, "PASS"),
    ),
    "refund_tieout": (
        f"period_month = '{FEB}'",
        (FEB, "applied", 1, 3.0, 3.0),
        (FEB, "other_month", 1, 1.0, 0.0),
        (FEB, "no_subscription", 1, 0.0, 0.0),
    ),
    "owner_alerts": (
        "true",
        ("team", "a", "owner 5", "2025-12-05", "STALE", "fresh", 2, "2025-12-03"),
        (
            "team",
            "b",
            "owner 5",
            "2025-12-05",
            "FAILED",
            "governed,fresh",
            1,
            "2025-12-05",
        ),
    ),
    "check_definitions": (
        "true",
        (1, "base", "defined_twice"),
        (1, "hollow", "no_inputs"),
        (1, "ping", "on_cycle"),
        (1, "pong", "on_cycle"),
        (2, "near", "undefined_input"),
        (2, "far", "undefined_input"),
    ),
    "entity_keys": (
        "metric_time BETWEEN '2026-01-05' AND '2026-01-31' AND user_key = 1",
        (USAGE, "1-2026-01-05", 1, "2026-01-05"),
        (USAGE, "1-2026-01-07", 1, "2026-01-07"),
        (REVENUE, "12", 1, "2026-01-15"),
    ),
    "check_unique": ("true", ("users", 1, 2, 2), ("usage_events", 2, 2, 1)),
    "metric_measure_override": (
        f"metric_time != '{FEB}'",
        ("net_mrr", DEC, 10.0, 10.0),
        ("net_mrr", JAN, 33.0, 37.0),
        ("net_mrr", MAR, 0.0, 20.0),
        ("net_revenue_mom", DEC, None, None),
        ("net_revenue_mom", JAN, 3.3, 3.7),
        ("net_revenue_mom", MAR, 0.0, 20 / 12),
    ),
}


@pytest.fixture(scope="module")
def service_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, service_dir, name):
    predicate, *expected = EXPECTED[name]
    assert_same_rows(
        collect_sorted_rows(
            discover_queries()[name](spark, service_dir).filter(predicate)
        ),
        expected,
    )
