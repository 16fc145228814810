"""Properties of the physical plans that decide whether a job survives large, skewed data."""

import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallyseal.certification import lineage
from tallyseal.certification.lineage import find_definition_errors
from tallyseal.operators import graph
from tallyseal.queries import discover_queries
from tallyseal.sources.scratch import checkpointed, new_scratch_path, stored
from tallyseal.sources.tables import TableFolder
from tallyseal.warehouse.dimensions import get_latest_users
from tallyseal.warehouse.facts import apply_refunds
from tests.support import (
    NO_SKEW_MITIGATION_CONF,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
    write_tables,
)

QUERIES = discover_queries()


def scanned_columns(plan):
    without_ids = re.sub(r"#\d+L?", "", plan)
    return [
        set(columns.split(","))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", without_ids)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "metric_query",
        "governed_totals",
        "golden_values",
        "parity_by_period",
        "parity_three_way",
        "top_storage_users",
    ],
)
def test_events_are_scanned_once_and_only_for_the_needed_columns(
    spark, sample_dir, name
):
    scans = scanned_columns(get_executed_plan(QUERIES[name](spark, sample_dir)))
    assert [columns for columns in scans if "event_ts" in columns] == [
        {"user_id", "event_ts", "storage_bytes"}
    ]


@pytest.mark.parametrize("name", ["parity_by_period", "parity_three_way"])
def test_the_sides_of_a_comparison_do_not_each_net_off_the_refunds(
    spark, sample_dir, name
):
    scans = scanned_columns(get_executed_plan(QUERIES[name](spark, sample_dir)))
    assert not [columns for columns in scans if "subscription_id" in columns]


def test_the_links_into_a_hub_are_spread_without_adaptive_execution(spark):
    links = spark.range(1, 6001).selectExpr(
        "id % 1 AS graph", "id AS node", "id % 1 AS target", "1 AS length"
    )
    with session_settings(spark, NO_SKEW_MITIGATION_CONF):
        shortened = graph._compress_paths(checkpointed(links))
        loads = [
            row["count"]
            for row in shortened.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(loads) == 6000
    assert max(loads) < 2000


def test_counting_users_does_not_read_storage(spark, sample_dir):
    assert scanned_columns(
        get_executed_plan(QUERIES["metric_mau"](spark, sample_dir))
    ) == [{"user_id", "event_ts"}]


def test_calendar_bounds_reach_the_scan(spark, sample_dir):
    assert "GreaterThanOrEqual(event_ts,2025-12-05" in get_executed_plan(
        QUERIES["rolling_active_users"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", ["golden_wau", "golden_mau", "golden_paid_conversion"])
def test_golden_series_read_only_the_events_of_their_calendar(spark, sample_dir, name):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert (
        "GreaterThanOrEqual(event_ts,2026-01-01" in plan
        and "LessThan(event_ts,2026-04-01" in plan
    )


def test_ranks_are_cut_before_the_shuffle(spark, sample_dir):
    users = TableFolder(spark, sample_dir)["users"]
    for ranked in (
        get_latest_users(users),
        QUERIES["top_storage_users"](spark, sample_dir),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(ranked))


def test_a_charge_that_is_repeated_endlessly_is_split_among_tasks(spark):
    month = "DATE '2026-01-01' + int(subscription_id % 2) AS period_month"
    ids = spark.range(90_000, numPartitions=9)
    charges = ids.selectExpr(
        "if(id % 3 = 0, id, 1) AS subscription_id", "id / 100 AS mrr_amount"
    )
    refunds = spark.range(1000).selectExpr(
        "id AS refund_id", "id AS subscription_id", "1D AS refund_amount"
    )
    netted = apply_refunds(
        charges.selectExpr("*", month), refunds.selectExpr("*", month)
    )
    with session_settings(spark, NO_SKEW_MITIGATION_CONF):
        tasks = collect_sorted_rows(
            netted.groupBy(spark_partition_id()).agg(count("*"), F.sum("refund_amount"))
        )
    assert max(rows for _, rows, _ in tasks) < 30_000
    assert sum(refunded for _, _, refunded in tasks) == 60_334


@pytest.fixture
def sizes(monkeypatch):
    """The number of rows after each step of a graph search."""
    counts = []

    def counted(keep, rows):
        counts.append((kept := keep(rows)).count())
        return kept

    for keep in (checkpointed, stored):
        monkeypatch.setattr(graph, keep.__name__, partial(counted, keep))
    return counts


def test_a_large_cycle_is_found_without_forming_pairs(spark, sizes):
    ring = spark.range(300).selectExpr(
        "1 AS graph", "id AS node", "(id + 1) % 300 AS target"
    )
    assert graph.find_cycle_nodes(ring).count() == 300
    assert max(sizes) <= 600 and len(sizes) < 40


def test_a_long_chain_of_definitions_is_checked_without_forming_pairs(spark, sizes):
    metrics = spark.range(20_000).selectExpr(
        "1L AS run_id", "string(id) AS metric", "array(string(id + 1)) AS inputs"
    )
    problems = find_definition_errors(
        metrics.selectExpr("*", "'derived' AS metric_type")
    )
    assert collect_sorted_rows(problems.groupBy("problem").count()) == [
        ("undefined_input", 20_000)
    ]
    assert max(sizes) <= 20_001 and len(sizes) < 60


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("check_definitions", [(1, "a", "undefined_input"), (1, "b", "on_cycle")]),
        ("metric_lineage", [(1, "a", "c", 1, False), (1, "b", "b", 1, True)]),
        (
            "failure_root_causes",
            [(1, "a", "c", 1), (1, "b", None, None), (1, "c", "c", 0)],
        ),
    ],
)
def test_no_step_through_the_definitions_broadcasts_them(
    spark, tmp_path, monkeypatch, name, expected
):
    plans = []

    def planned(keep, rows):
        plans.append(get_executed_plan(rows.select("*")))
        return keep(rows)

    for module, keep in (
        (graph, checkpointed),
        (graph, stored),
        (lineage, checkpointed),
    ):
        monkeypatch.setattr(module, keep.__name__, partial(planned, keep))
    tables = {
        "metric_definitions": [
            (1, "a", "derived", ["c"], ""),
            (1, "b", "derived", ["b"], ""),
        ],
        "metric_readings": [
            (n, 1, metric, "", "day", "count", "", 1.0, 2.0, None)
            for n, metric in enumerate("abc")
        ],
    }
    result = QUERIES[name](spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(result) == expected
    assert plans and not [
        plan for plan in (*plans, get_executed_plan(result)) if "Broadcast" in plan
    ]


@pytest.mark.parametrize("name", ["scorecard", "owner_alerts", "metric_lineage"])
def test_a_result_outlives_the_executors_that_computed_its_steps(spark, odd_dir, name):
    result = QUERIES[name](spark, odd_dir)
    before = collect_sorted_rows(result)

    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        environment.blockManager().master().removeRdd(rdd_id, True)
    assert collect_sorted_rows(result) == before


def test_scratch_space_is_the_folder_that_the_session_names(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "job")
