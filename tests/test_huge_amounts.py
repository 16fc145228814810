"""Test that a charge overflowing 64-bit cents neither fails a query nor reduces the precision of other amounts."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from tallyseal.analytics.queries import (
    metrics_by_segment,
    mrr_movements,
    subscription_spine,
)
from tallyseal.certification.queries import period_shift_diagnosis, variance_by_segment
from tallyseal.quality.queries import refund_tieout
from tallyseal.quality.tieout import tie_out_facts
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT
from tallyseal.sources.tables import TableFolder
from tallyseal.streaming.queries import stream_net_mrr
from tallyseal.streaming.revenue import NetRevenueStream
from tallyseal.warehouse.facts import build_revenue_fact, usage_fact
from tests.clean_tables import CLEAN_TABLES
from tests.support import collect_sorted_rows, write_tables

HUGE_AMOUNT = 1e17
JANUARY_FILTER = "month_start = '2026-01-01'"


@pytest.fixture(scope="module")
def huge_dir(spark, tmp_path_factory):
    """Add a huge charge and a huge unmatched refund to January's two charges of 24 and refund of 6.50."""
    january = date(2026, 1, 1)
    loaded_at = datetime(2026, 4, 1)
    extra_rows = {
        "subscriptions": (13, 3, "pro", january, HUGE_AMOUNT, loaded_at),
        "refunds": (3, 99, january, HUGE_AMOUNT, loaded_at),
    }
    tables = CLEAN_TABLES | {
        name: [*CLEAN_TABLES[name], row] for name, row in extra_rows.items()
    }
    return write_tables(tmp_path_factory.mktemp("huge"), tables)


def test_omitted_refund_is_detected_despite_huge_charge(spark, huge_dir):
    january_df = variance_by_segment(spark, huge_dir).filter(JANUARY_FILTER)
    assert collect_sorted_rows(january_df, "difference", "share_of_month") == [
        (6.5, 1.0)
    ]


def test_late_booked_refund_differences_net_to_exactly_zero(spark, huge_dir):
    months = collect_sorted_rows(
        period_shift_diagnosis(spark, huge_dir),
        "month(month_start)",
        "difference",
        "carried",
    )
    assert months == [(1, 6.5, 6.5), (2, 24.0, 30.5), (3, 0.0, 30.5), (4, -30.5, 0.0)]


def test_huge_charge_is_reported_as_new_then_churned_mrr(spark, huge_dir):
    january, february, march = collect_sorted_rows(
        mrr_movements(spark, huge_dir), "month_start", "new_mrr", "churned_mrr"
    )
    assert january[1] == pytest.approx(HUGE_AMOUNT) == february[2]
    assert march[1:] == (0.0, 0.0)


def test_huge_charge_is_reported_for_its_user_and_segment(spark, huge_dir):
    assert collect_sorted_rows(
        subscription_spine(spark, huge_dir).filter("user_id = 3"), "net_amount"
    ) == [(HUGE_AMOUNT,)]
    total_df = metrics_by_segment(spark, huge_dir).filter(
        f"{JANUARY_FILTER} AND level = 'total'"
    )
    assert collect_sorted_rows(total_df, "net_mrr") == [(pytest.approx(HUGE_AMOUNT),)]


def test_reconciliation_reports_huge_unmatched_refund(spark, huge_dir):
    outcomes = collect_sorted_rows(
        refund_tieout(spark, huge_dir), "outcome", "source_amount", "fact_amount"
    )
    assert outcomes == [
        ("applied", 6.5, 6.5),
        ("applied", 24.0, 24.0),
        ("no_subscription", HUGE_AMOUNT, 0.0),
    ]


def test_revenue_stream_handles_huge_charge(spark, huge_dir):
    january_df = stream_net_mrr(spark, huge_dir).filter(JANUARY_FILTER)
    assert collect_sorted_rows(
        january_df, "charge_rows", "gross_mrr", "refund_total"
    ) == [(3, pytest.approx(HUGE_AMOUNT), 6.5)]


def test_existing_bigint_ledger_accepts_huge_charge_and_refund(spark, tmp_path):
    month = "DATE '2026-01-01'"
    ledger_df = spark.sql(
        f"""FROM VALUES (1L, {month}, {month}, 1L, 2400L, 650L)
        AS ledger(subscription_id, period_month, month_start, charge_rows, charged, refunded) SELECT *"""
    )
    ledger_df.write.partitionBy("month_start").parquet(str(tmp_path / "ledger.parquet"))
    batch_df = spark.sql(
        f"""FROM VALUES (2L, {month}, {HUGE_AMOUNT}, NULL), (2L, {month}, NULL, {HUGE_AMOUNT})
        AS batch(subscription_id, period_month, mrr_amount, refund_amount) SELECT *"""
    )
    stream = NetRevenueStream(spark, str(tmp_path))
    stream.apply(batch_df, batch_id=1)
    assert collect_sorted_rows(stream.read(), "charge_rows", "net_mrr") == [(2, 17.5)]


@pytest.mark.parametrize(
    ("edit", "failing"), [(0.0, []), (0.01, [(REVENUE_FACT, "2026-01-01")])]
)
def test_one_cent_discrepancy_is_detected_despite_huge_charge(
    spark, huge_dir, edit, failing
):
    feeds = TableFolder(spark, huge_dir)
    adjusted_amount = expr(f"net_amount + if(subscription_id = 12, {edit}D, 0)")
    facts = {
        USAGE_FACT: usage_fact(feeds["usage_events"]),
        REVENUE_FACT: build_revenue_fact(
            feeds["subscriptions"], feeds["refunds"]
        ).withColumn("net_amount", adjusted_amount),
    }
    assert (
        collect_sorted_rows(
            tie_out_facts(feeds, facts).filter("status = 'FAIL'"),
            "fact_name",
            "period_start",
        )
        == failing
    )
