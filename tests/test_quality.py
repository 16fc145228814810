from datetime import date

import pytest

from tallyseal.quality.checks import (
    NotNull,
    Predicate,
    Relationship,
    Unique,
    run_checks,
)
from tallyseal.quality.monitors import monitor_daily_volume, profile_late_arrivals
from tallyseal.quality.screening import KEPT, screen, screen_inputs
from tallyseal.quality.tieout import tie_out_facts
from tallyseal.settings import DEFAULT_PERIOD, ReportingPeriod
from tallyseal.sources.schemas import FEEDS, REVENUE_FACT, USAGE_FACT
from tallyseal.sources.tables import TableFolder
from tallyseal.warehouse.models import create_models
from tests.support import collect_sorted_rows, table


def test_counts_failures_for_each_check_type(spark):
    tables = {
        "child": table(spark, "key int", [1], [1], [1], [2], [9], [9], [None], [None]),
        "parent": table(spark, "id bigint", [1], [1], [2], [None]),
    }
    checks = [
        NotNull("child", "key"),
        Unique("child", "key"),
        Relationship("child", "key", "parent", "id"),
        Predicate("child", "key", "key < 2"),
        Predicate("child", "key", "key < 0", name="negative"),
    ]
    assert collect_sorted_rows(
        run_checks(tables, checks), "check_name", "failures", "status"
    ) == [
        ("negative", 0, "PASS"),
        ("not_null", 2, "FAIL"),
        ("predicate", 3, "FAIL"),
        ("relationships", 2, "FAIL"),
        ("unique", 2, "FAIL"),
    ]


def test_screening_is_lossless_and_idempotent(spark, odd_dir, tmp_path):
    inputs = TableFolder(spark, odd_dir)
    screened = screen_inputs(spark, inputs, str(tmp_path), DEFAULT_PERIOD)
    for feed in FEEDS:
        assert collect_sorted_rows(
            screened[feed].union(screened.quarantined(feed).drop("reason"))
        ) == collect_sorted_rows(inputs[feed])
        assert set(
            collect_sorted_rows(screen(screened, feed, DEFAULT_PERIOD), "reason")
        ) == {(KEPT,)}


@pytest.mark.parametrize(
    ("rows", "status"), [(1, "LOW"), (2, "PASS"), (8, "PASS"), (9, "HIGH")]
)
def test_daily_volume_bounds_are_inclusive(spark, rows, status):
    days = [*range(1, 8)] * 4 + [8] * rows
    events_df = table(
        spark, "usage_events", *((1, 1, f"2026-01-0{day} 12:00:00") for day in days)
    )
    volume_df = monitor_daily_volume(
        events_df, ReportingPeriod(date(2026, 1, 1), date(2026, 1, 8), date(2026, 1, 8))
    )
    assert collect_sorted_rows(volume_df.filter("status != 'SKIP'")) == [
        ("2026-01-08", rows, 4.0, status)
    ]


def test_row_loaded_exactly_at_cutoff_is_not_late(spark):
    load_times = ["2026-01-02 06:00:00", "2026-01-02 06:00:01", "2026-01-04 06:00:00"]
    events_df = table(
        spark,
        "usage_events",
        *((1, 1, "2026-01-01 12:00:00", "", 0, loaded_at) for loaded_at in load_times),
    )
    assert collect_sorted_rows(profile_late_arrivals(events_df)) == [
        ("2026-01-01", 3, 2, 2, 2)
    ]


def test_tie_out_fails_on_missing_day_and_one_cent_mismatch(spark, clean_dir):
    models = create_models(spark, clean_dir)
    corrupted_facts = {
        USAGE_FACT: models[USAGE_FACT].filter("date_day != '2026-01-06'"),
        REVENUE_FACT: models[REVENUE_FACT].replace(17.5, 17.49, "net_amount"),
    }
    assert collect_sorted_rows(
        tie_out_facts(models, corrupted_facts).filter("status = 'FAIL'").drop("status")
    ) == [
        (REVENUE_FACT, "2026-01-01", 2, 2, 41.5, 41.49),
        (USAGE_FACT, "2026-01-06", 3, 0, 6e8, None),
    ]
