"""Test the results, shuffles and scans of skewed joins to a summary table that is too large to broadcast."""

import re

import pytest

from tallyseal.certification.team_runs import (
    certify_runs,
    evaluate_freshness,
    find_unmatched_names_by_run,
)
from tallyseal.operators.skew import skewed_lookup
from tallyseal.queries import discover_queries
from tests.support import (
    NO_SKEW_MITIGATION_CONF,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
    collect_shuffle_stats,
    count_rows_per_partition,
)

QUERIES = discover_queries()

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

RUNS = 3000
READINGS_PER_RUN = 10
HOT_READINGS = 60_000


@pytest.fixture
def runs(spark):
    source_expr = "struct(DATE '2026-03-30' AS max_event_date, 1L AS row_count)"
    return spark.range(RUNS).selectExpr(
        "id AS run_id",
        "DATE '2026-03-31' AS as_of",
        f"{source_expr} AS usage_source",
        f"{source_expr} AS revenue_source",
    )


@pytest.fixture
def readings(spark):
    """Return ten readings per run, interleaved with duplicates for run 7 that make up two thirds of all rows."""
    ids_df = spark.range(RUNS * READINGS_PER_RUN + HOT_READINGS, numPartitions=9)
    return ids_df.selectExpr(
        "if(id % 3 = 0, id, -1) AS reading_id",
        f"if(id % 3 = 0, id DIV {3 * READINGS_PER_RUN}, 7) AS run_id",
        *(
            f"'day' AS {name}"
            for name in ("metric", "owner", "grain", "kind", "definition_file")
        ),
        "1D AS semantic_value",
        "1D AS reference_value",
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF, NO_SKEW_MITIGATION_CONF])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_skewed_lookup_matches_plain_join(spark, how, settings):
    # Cover matched, unmatched and partially null join keys, with both hot and non-hot keys of each kind.
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id % 101 END AS key"
    df = spark.range(6000, numPartitions=5).selectExpr(
        "id % 7 AS value", key_expr, "nullif(id % 3, 2) AS part"
    )
    summary_df = spark.range(0, 120, 2).selectExpr(
        "nullif(id, 0) AS key", "explode(array(0L, NULL)) AS part", "id"
    )
    with session_settings(spark, settings):
        joined_df = skewed_lookup(df, summary_df, ["key", "part"], how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(summary_df, ["key", "part"], how)
        )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF, NO_SKEW_MITIGATION_CONF])
def test_month_filter_is_pushed_down_to_every_subscriptions_scan(
    spark, sample_dir, settings
):
    with session_settings(
        spark, settings | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        fact_df = QUERIES["fct_subscription_revenue"](spark, sample_dir)
        plan = get_executed_plan(fact_df.filter("month_start = DATE '2026-02-01'"))
    scans = re.findall(
        r"FileScan parquet \[subscription_id.*/subscriptions\.parquet.*", plan
    )
    assert scans and all("EqualTo(period_month,2026-02-01)" in scan for scan in scans)


def test_hot_key_readings_skip_shuffle_and_others_are_shuffled_once(
    spark, runs, readings
):
    with session_settings(spark, NO_SKEW_MITIGATION_CONF):
        shuffles = collect_shuffle_stats(
            evaluate_freshness(readings, runs).select("reading_id", "fresh.status")
        )
    assert (
        sum(row_count for columns, row_count in shuffles if "as_of" in columns) == RUNS
    )
    assert (
        sum(row_count for columns, row_count in shuffles if "reading_id" in columns)
        == (RUNS - 1) * READINGS_PER_RUN
    )


def test_certify_runs_spreads_hot_key_duplicates_across_partitions(
    spark, runs, readings
):
    with session_settings(spark, NO_SKEW_MITIGATION_CONF):
        partition_sizes = count_rows_per_partition(
            certify_runs(
                runs, readings, find_unmatched_names_by_run(readings, readings)
            )
        )
    assert sum(partition_sizes) == RUNS * READINGS_PER_RUN + HOT_READINGS
    assert max(partition_sizes) < HOT_READINGS / 8


def test_null_join_keys_are_spread_across_partitions(spark, runs, readings):
    with session_settings(spark, NO_SKEW_MITIGATION_CONF):
        partition_sizes = count_rows_per_partition(
            evaluate_freshness(readings.replace(7, None, "run_id"), runs)
        )
    assert max(partition_sizes) < HOT_READINGS / 8
