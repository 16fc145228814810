from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyseal.plans.build import build
from tallyseal.settings import DEFAULT_PERIOD, ReportingPeriod
from tallyseal.sources.loads import split_into_monthly_loads
from tallyseal.sources.partitioned import PartitionedTable
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT
from tallyseal.sources.tables import TableFolder
from tallyseal.warehouse.clustering import publish_clustered
from tallyseal.warehouse.dimensions import build_date_dimension, build_plan_dimension
from tallyseal.warehouse.facts import build_revenue_fact, usage_fact
from tallyseal.warehouse.freshness import compute_fact_freshness
from tallyseal.warehouse.incremental import (
    IncrementalRevenueFact,
    IncrementalUsageFact,
    IncrementalUserDimension,
)
from tallyseal.warehouse.models import create_models
from tests.support import (
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
    table,
)

JAN, FEB = "2026-01-01", "2026-02-01"
EARLY = "2026-01-02 00:00:00"
LATE = "2026-03-02 00:00:00"


def test_usage_fact_uses_max_daily_storage(spark):
    events = table(
        spark,
        "usage_events",
        (1, 7, "2026-01-05 00:00:00", "view", 100),
        (2, 7, "2026-01-05 23:59:59", "sync", 300),
        (3, 7, "2026-01-06 00:00:00", "edit", 50),
    )
    assert collect_sorted_rows(usage_fact(events)) == [
        (7, "2026-01-05", 1, 300),
        (7, "2026-01-06", 1, 50),
    ]


def test_revenue_fact_applies_refunds_only_to_matching_month(spark):
    charges = table(
        spark, "subscriptions", *((n, n, "pro", JAN, 24.0) for n in (1, 2, 3, 4))
    )
    refund_rows = [
        (1, 1, JAN, 10.0),
        (2, 2, FEB, 5.0),
        (3, 3, JAN, 0.1),
        (4, 3, JAN, 0.2),
        (5, 4, JAN, 30.0),
    ]
    refunds = table(spark, "refunds", *refund_rows)
    actual = collect_sorted_rows(
        build_revenue_fact(charges, refunds),
        "subscription_id",
        "refund_amount",
        "net_amount",
    )
    assert actual == [(1, 10.0, 14.0), (2, 0.0, 24.0), (3, 0.3, 23.7), (4, 30.0, -6.0)]


def test_date_dimension_includes_both_bounds_and_starts_weeks_on_monday(spark):
    period = ReportingPeriod(date(2026, 1, 4), date(2026, 1, 5), date(2026, 1, 5))
    assert collect_sorted_rows(build_date_dimension(spark, period)) == [
        ("2026-01-04", "2026-01-04", "2025-12-29", JAN),
        ("2026-01-05", "2026-01-05", "2026-01-05", JAN),
    ]


def test_reporting_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        ReportingPeriod(date(2026, 1, 2), date(2026, 1, 1), date(2026, 1, 1))


def test_only_the_free_plan_is_unpaid(spark):
    assert collect_sorted_rows(build_plan_dimension(spark).filter("NOT is_paid")) == [
        ("free", "Free", 0.0, False)
    ]


@pytest.mark.parametrize(
    ("day", "lag", "fresh"), [(9, -1, True), (12, 2, True), (13, 3, False)]
)
def test_freshness_is_measured_from_as_of_date(spark, day, lag, fresh):
    facts = {
        USAGE_FACT: table(spark, USAGE_FACT, (1, "2026-03-10")),
        REVENUE_FACT: table(spark, REVENUE_FACT),
    }
    assert collect_sorted_rows(compute_fact_freshness(facts, date(2026, 3, day))) == [
        (REVENUE_FACT, None, 0, None, None),
        (USAGE_FACT, "2026-03-10", 1, lag, fresh),
    ]


def test_staging_and_intermediate_models_can_be_queried_as_views(spark, clean_dir):
    create_models(spark, clean_dir).register_views()
    joined = spark.sql(
        "SELECT sum(net_amount) FROM int_subscription_months JOIN stg_users USING (user_id)"
    )
    assert collect_sorted_rows(joined) == [(113.5,)]


def test_monthly_loads_cover_all_rows(spark):
    timestamps = [
        "2025-06-01 00:00:00",
        "2026-01-31 23:59:59",
        "2026-02-01 00:00:00",
        "2026-09-01 00:00:00",
    ]
    loads = split_into_monthly_loads(
        table(spark, "n int, loaded_at timestamp_ntz", *enumerate(timestamps)),
        DEFAULT_PERIOD,
    )
    assert [collect_sorted_rows(load, "n") for load in loads] == [
        [(0,), (1,)],
        [(2,)],
        [(3,)],
    ]


def test_publish_clustered_overwrites_facts_and_supports_partition_pruning(
    spark, odd_dir, clean_dir, tmp_path
):
    publish_clustered(spark, create_models(spark, odd_dir), str(tmp_path))
    facts = create_models(spark, clean_dir)
    published = publish_clustered(spark, facts, str(tmp_path))

    for fact in (USAGE_FACT, REVENUE_FACT):
        assert dict(published[fact].dtypes) == dict(facts[fact].dtypes)
        assert collect_sorted_rows(
            published[fact], *facts[fact].columns
        ) == collect_sorted_rows(facts[fact])
    assert "PartitionFilters: [isnotnull(date_day" in get_executed_plan(
        published[USAGE_FACT].filter("date_day = '2026-01-05'")
    )


def test_usage_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    fact = IncrementalUsageFact(spark, str(tmp_path))
    fact.merge(
        table(
            spark,
            "usage_events",
            (1, 1, "2026-01-05 10:00:00", "", 5),
            (2, 1, "2026-01-06 10:00:00", "", 5),
        )
    )
    unaffected_files = {
        path for path in fact.read().inputFiles() if "2026-01-06" in path
    }

    fact.merge(table(spark, "usage_events", (3, 1, "2026-01-05 11:00:00", "", 9, LATE)))
    assert unaffected_files and unaffected_files < set(fact.read().inputFiles())
    assert collect_sorted_rows(fact.read(), "date_day", "storage_bytes_day") == [
        ("2026-01-05", 9),
        ("2026-01-06", 5),
    ]


def test_user_merge_leaves_no_stale_row_when_partition_changes(spark, tmp_path):
    dimension = IncrementalUserDimension(spark, str(tmp_path))
    old = (1, JAN, "NZ", "ads", EARLY)
    new = (1, FEB, None, "ads", LATE)
    for row in (old, new, old):
        dimension.merge(table(spark, "users", row))
    assert collect_sorted_rows(dimension.read()) == [new]


def test_revenue_merge_handles_early_arriving_and_reassigned_refunds(spark, tmp_path):
    fact = IncrementalRevenueFact(spark, str(tmp_path))
    empty_charges = table(spark, "subscriptions")
    fact.merge(empty_charges, table(spark, "refunds", (1, 1, JAN, 4.0, EARLY)))
    charges = table(
        spark, "subscriptions", (1, 1, "pro", JAN, 24.0), (2, 1, "pro", FEB, 24.0)
    )
    fact.merge(charges, table(spark, "refunds"))
    assert collect_sorted_rows(fact.read(), "subscription_id", "net_amount") == [
        (1, 20.0),
        (2, 24.0),
    ]

    fact.merge(empty_charges, table(spark, "refunds", (1, 2, FEB, 5.0, LATE)))
    assert collect_sorted_rows(fact.read(), "subscription_id", "net_amount") == [
        (1, 24.0),
        (2, 19.0),
    ]


def test_build_range_partitions_usage_fact_by_day(spark, sample_dir, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        built_tables = build(
            spark, TableFolder(spark, sample_dir), str(tmp_path), DEFAULT_PERIOD
        )

    files = sorted((tmp_path / f"{USAGE_FACT}.parquet").glob("part-*"))
    date_stats = [
        pq.read_metadata(file).row_group(0).column(1).statistics for file in files
    ]
    assert (
        len(date_stats) == 8
        and sum(stats.min <= date(2026, 2, 17) <= stats.max for stats in date_stats)
        <= 2
    )
    assert "EqualTo(date_day,2026-02-17)" in get_executed_plan(
        built_tables[USAGE_FACT].filter("date_day = '2026-02-17'")
    )


MERGE_CASES = {
    IncrementalUsageFact: lambda n: {
        "usage_events": (n, n, "2026-01-05 10:00:00", "sync", 5)
    },
    IncrementalUserDimension: lambda n: {"users": (n, JAN, "NZ", "ads")},
    IncrementalRevenueFact: lambda n: {
        "subscriptions": (n, n, "pro", JAN, 24.0),
        "refunds": (n, n, JAN, 4.0),
    },
}


@pytest.mark.parametrize(
    ("kind", "fatal_swap"),
    [*((kind, 1) for kind in MERGE_CASES), (IncrementalRevenueFact, 2)],
)
def test_merge_retry_recovers_from_failed_partition_swap(
    spark, tmp_path, monkeypatch, kind, fatal_swap
):
    model = kind(spark, str(tmp_path))
    original_replace = PartitionedTable.replace
    replace_calls = []

    def merge_batch(batch_id):
        model.merge(
            *(
                table(spark, table_name, row)
                for table_name, row in MERGE_CASES[kind](batch_id).items()
            )
        )

    def replace_with_simulated_failure(target, df, partitions):
        replace_calls.append(target)
        original_replace(
            target, df.limit(0) if len(replace_calls) == fatal_swap else df, partitions
        )
        if len(replace_calls) == fatal_swap:
            raise OSError("power cut")

    merge_batch(1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(PartitionedTable, "replace", replace_with_simulated_failure)
        merge_batch(2)
    merge_batch(2)

    assert collect_sorted_rows(model.read(), "user_id") == [(1,), (2,)]
    assert (
        kind is not IncrementalRevenueFact
        or collect_sorted_rows(model.read(), "net_amount") == [(20.0,)] * 2
    )
