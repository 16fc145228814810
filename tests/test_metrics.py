import subprocess
import sys
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

import tallyseal
from tallyseal.golden.series import golden_series
from tallyseal.metrics.changes import find_restatements
from tallyseal.metrics.definitions import (
    DefinitionError,
    DerivedMetric,
    MetricInput,
    Measure,
    RatioMetric,
    SimpleMetric,
)
from tallyseal.metrics.evaluate import metric_series, metric_totals, query_metrics
from tallyseal.metrics.saas import SAAS_CATALOG, inject_refund_bug
from tallyseal.metrics.views import MetricView
from tallyseal.settings import DEFAULT_PERIOD
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT
from tallyseal.warehouse.dimensions import build_date_dimension
from tests.support import collect_sorted_rows, table


def make_star_schema(spark, usage_rows=(), net_by_month=None):
    """Build a star schema from ``(user_id, day, bytes)`` rows and one user's net amount per month of 2026."""
    revenue_rows = [
        (month, 1, "pro", f"2026-{month:02}-01", net, 0.0, net)
        for month, net in (net_by_month or {}).items()
    ]
    return {
        USAGE_FACT: table(
            spark,
            USAGE_FACT,
            *((user_id, day, 1, size_bytes) for user_id, day, size_bytes in usage_rows),
        ),
        REVENUE_FACT: table(spark, REVENUE_FACT, *revenue_rows),
        "dim_date": build_date_dimension(spark, DEFAULT_PERIOD),
    }


def extend_catalog(*metrics):
    return replace(SAAS_CATALOG, metrics=(*SAAS_CATALOG.metrics, *metrics))


def test_distinct_user_counts_are_recomputed_at_each_grain(spark):
    facts = make_star_schema(spark, [(1, "2026-01-04", 0), (1, "2026-01-05", 0)])
    assert collect_sorted_rows(
        query_metrics(facts, SAAS_CATALOG, [("wau", "week"), ("mau", "month")])
    ) == [
        ("mau", "month", "2026-01-01", 1.0),
        ("wau", "week", "2025-12-29", 1.0),
        ("wau", "week", "2026-01-05", 1.0),
    ]


def test_mom_ratio_is_undefined_when_previous_month_is_missing_or_zero(spark):
    facts = make_star_schema(spark, net_by_month={1: 10.0, 3: 0.0, 4: 5.0, 5: 10.0})
    governed = collect_sorted_rows(
        metric_series(facts, SAAS_CATALOG, "net_revenue_mom"),
        "month(metric_time)",
        "net_revenue_mom",
    )
    golden = collect_sorted_rows(
        golden_series(facts, ["net_revenue_mom"]),
        "month(grain_date)",
        "reference_value",
    )
    assert governed == [(1, None), (3, None), (4, None), (5, 2.0)]
    assert golden == [(4, None), (5, 2.0)]


def test_totals_skip_null_periods_and_are_null_for_empty_series(spark):
    facts = make_star_schema(spark, net_by_month={1: 100.5, 2: 201.0})
    totals_df = metric_totals(
        facts, SAAS_CATALOG, ["dau", "net_mrr", "net_revenue_mom"]
    )
    assert collect_sorted_rows(totals_df) == [
        ("dau", None, 0),
        ("net_mrr", 301.5, 2),
        ("net_revenue_mom", 2.0, 1),
    ]


def test_date_dimension_bounds_golden_wau_and_mau_but_not_dau(spark):
    facts = make_star_schema(spark, [(1, "2025-12-31", 0)])
    assert collect_sorted_rows(golden_series(facts, ["dau", "wau", "mau"])) == [
        ("dau", "2025-12-31", 1.0)
    ]


def test_golden_conversion_is_zero_without_payers_and_null_without_activity(spark):
    facts = make_star_schema(spark, [(1, "2026-01-05", 0)], {2: 5.0})
    conversion = collect_sorted_rows(
        golden_series(facts, ["paid_conversion"]),
        "month(grain_date)",
        "reference_value",
    )
    assert conversion == [(1, 0.0), (2, None), (3, None)]


def test_only_golden_series_filters_on_activity_flag(spark):
    facts = {
        **make_star_schema(spark),
        USAGE_FACT: table(spark, USAGE_FACT, (1, "2026-01-05", 0, 1)),
    }
    assert collect_sorted_rows(golden_series(facts, ["dau"])) == []
    assert collect_sorted_rows(metric_series(facts, SAAS_CATALOG, "dau")) == [
        ("2026-01-05", 1)
    ]


def test_golden_queries_do_not_import_governed_definitions():
    script = "import sys, tallyseal.golden.queries; sys.exit('tallyseal.metrics' in sys.modules)"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(tallyseal.__file__).parents[1],
        check=True,
    )


def test_new_metric_requires_only_a_definition(spark):
    catalog = extend_catalog(
        RatioMetric("revenue_per_active", "net_mrr", "mau"),
        DerivedMetric(
            "gain",
            "now - old",
            (
                MetricInput("revenue_per_active", "now"),
                MetricInput("revenue_per_active", "old", 2),
            ),
        ),
    )
    facts = make_star_schema(
        spark,
        [(1, "2026-01-05", 0), (1, "2026-03-05", 0), (2, "2026-03-06", 0)],
        {1: 10.0, 3: 50.0},
    )
    gains = collect_sorted_rows(metric_series(facts, catalog, "gain"))
    assert gains == [("2026-01-01", 10.0, None, None), ("2026-03-01", 25.0, 10.0, 15.0)]


def test_month_offset_at_day_grain_uses_same_day_of_month(spark):
    catalog = extend_catalog(
        DerivedMetric(
            "growth",
            "now - old",
            (MetricInput("dau", "now"), MetricInput("dau", "old", 1)),
            "day",
        )
    )
    facts = make_star_schema(
        spark,
        [
            (1, "2026-01-05", 0),
            (1, "2026-02-05", 0),
            (2, "2026-02-05", 0),
            (1, "2026-02-06", 0),
        ],
    )
    assert collect_sorted_rows(
        metric_series(facts, catalog, "growth").dropna(), "metric_time", "growth"
    ) == [("2026-02-05", 1)]


def test_sum_aggregation_is_independent_of_row_order(spark):
    catalog = SAAS_CATALOG.override("net_revenue", agg="sum")
    amounts = [("2026-01-01", amount) for amount in (1e16, 0.125, -1e16)]
    facts = {
        REVENUE_FACT: table(spark, "month_start date, net_amount double", *amounts)
    }
    assert collect_sorted_rows(metric_series(facts, catalog, "net_mrr")) == [
        ("2026-01-01", 0.125)
    ]


@pytest.mark.parametrize(
    ("request_", "complaint"),
    [
        (("churn", "month"), "unknown metric"),
        (("dau", "hour"), "unknown grain"),
        (("paid_conversion", "day"), "kept by month"),
    ],
)
def test_invalid_requests_are_rejected(request_, complaint):
    with pytest.raises(DefinitionError, match=complaint):
        query_metrics({}, SAAS_CATALOG, [request_])


@pytest.mark.parametrize(
    ("declare", "complaint"),
    [
        (lambda: extend_catalog(SimpleMetric("DAU", "active_users")), "more than once"),
        (
            lambda: extend_catalog(SimpleMetric("seats", "seat_count")),
            "unknown measure",
        ),
        (
            lambda: extend_catalog(SimpleMetric("two words", "active_users")),
            "letters, digits",
        ),
        (
            lambda: extend_catalog(
                RatioMetric("a", "b", "mau"), RatioMetric("b", "a", "mau")
            ),
            "depend on each other",
        ),
        (
            lambda: extend_catalog(
                DerivedMetric("a", "old", (MetricInput("wau", "old", 1),), "week")
            ),
            "do not line up",
        ),
        (lambda: Measure("m", "median", "x"), "not one of"),
        (lambda: MetricInput("dau", "grain"), "reserved"),
    ],
)
def test_invalid_definitions_are_rejected(declare, complaint):
    with pytest.raises(DefinitionError, match=complaint):
        declare()


def test_override_affects_dependents_without_mutating_original_catalog():
    assert inject_refund_bug().measure("net_revenue")[1].expr == "mrr_amount"
    assert SAAS_CATALOG.measure("net_revenue")[1].expr == "net_amount"
    assert [metric.name for metric in SAAS_CATALOG.dependents("net_revenue")] == [
        "net_mrr",
        "net_revenue_mom",
    ]


def test_detects_one_byte_restatement_below_double_precision(spark):
    previous_facts, current_facts = (
        make_star_schema(spark, [(1, "2026-01-05", 2**62 + extra_bytes)])
        for extra_bytes in (0, 1)
    )
    restatements_df = find_restatements(
        previous_facts,
        current_facts,
        SAAS_CATALOG,
        [("storage_gb_active", "day")],
        date(2026, 3, 1),
    )
    assert collect_sorted_rows(
        restatements_df, "earlier_value = current_value", "restated"
    ) == [(True, True)]


def test_view_can_be_grouped_by_any_of_its_dimensions(spark):
    dimensions = {"plan": "plan_id", "quarter": "quarter(month_start)"}
    view = MetricView("largest", REVENUE_FACT, dimensions, {"top": "max(net_amount)"})
    facts = make_star_schema(spark, net_by_month={1: 1.0, 2: 2.0, 4: 4.0})
    assert collect_sorted_rows(view.query(facts, by=["quarter"])) == [
        (1, 2.0),
        (2, 4.0),
    ]
    assert collect_sorted_rows(view.query(facts, by=[])) == [(4.0,)]
