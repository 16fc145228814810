"""Test stream recovery from mid-batch failures. Full-table results are compared with SQL in other tests."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyseal.sources.partitioned import PartitionedTable
from tallyseal.sources.tables import TableFolder
from tallyseal.sql_specs import load_sql
from tallyseal.streaming.load_checks import LoadChecksStream
from tallyseal.streaming.revenue import NetRevenueStream
from tallyseal.streaming.usage import (
    ActiveUsersStream,
    DeduplicatedEventsStream,
    SessionsStream,
    UsageFactStream,
)
from tests.support import (
    NO_SKEW_MITIGATION_CONF,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    session_settings,
    collect_shuffle_stats,
    table,
)

JOBS = {
    "stream_usage_fact": UsageFactStream,
    "stream_active_users": ActiveUsersStream,
    "stream_dedupe_events": DeduplicatedEventsStream,
    "stream_sessions": SessionsStream,
    "stream_net_mrr": NetRevenueStream,
    "stream_load_checks": LoadChecksStream,
}


def append_to_inbox(df, inbox, feed="usage_events"):
    df.write.mode("append").parquet(f"{inbox}/{feed}")


def make_events(spark, *timestamps):
    return table(
        spark, "usage_events", *((1, 1, event_ts, "sync", 1) for event_ts in timestamps)
    )


@pytest.mark.parametrize("name", JOBS)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    inputs = TableFolder(spark, odd_dir)
    inbox = str(tmp_path / "inbox")
    job = JOBS[name](
        spark,
        str(tmp_path / "job"),
        *([inputs["users"]] if name == "stream_load_checks" else []),
    )
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("power cut")

    def append_input_bucket(bucket):
        for feed in job.feeds:
            append_to_inbox(
                inputs[feed].filter(f"pmod(hash(*), 2) = {bucket}"), inbox, feed
            )

    append_input_bucket(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job, "apply", apply_and_fail)
        job.start(inbox).awaitTermination()
    append_input_bucket(1)
    job.start(inbox).awaitTermination()

    columns, expected = run_sql(odd_dir, load_sql(name))
    assert_same_rows(job.read().select(*columns).collect(), expected)


def test_late_event_merges_sessions_across_midnight_after_failed_write(
    spark, tmp_path, monkeypatch
):
    job = SessionsStream(spark, str(tmp_path / "job"))
    inbox = str(tmp_path / "inbox")
    append_to_inbox(
        make_events(spark, "2026-01-01 23:40:00", "2026-01-02 00:40:00"), inbox
    )
    job.start(inbox).awaitTermination()
    assert job.read().count() == 2

    original_replace = PartitionedTable.replace

    def truncate_partitions_and_fail(target_table, df, partitions):
        original_replace(target_table, df.limit(0), partitions)
        raise OSError("power cut")

    append_to_inbox(make_events(spark, "2026-01-02 00:10:00"), inbox)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(PartitionedTable, "replace", truncate_partitions_and_fail)
        job.start(inbox).awaitTermination()
    job.start(inbox).awaitTermination()
    assert collect_sorted_rows(job.read()) == [
        (1, "2026-01-01 23:40:00", "2026-01-02 00:40:00", 3, 1)
    ]


def test_batch_merge_shuffles_each_session_once(spark, tmp_path, monkeypatch):
    def make_events_for_all_users(event_ts):
        return table(
            spark,
            "usage_events",
            *((user_id, user_id, event_ts, "sync", 1) for user_id in range(500)),
        )

    job = SessionsStream(spark, str(tmp_path))
    original_rewrite = PartitionedTable.rewrite
    shuffle_row_counts = []

    def record_shuffles_and_rewrite(target_table, df, *args):
        shuffle_row_counts.extend(
            row_count for _, row_count in collect_shuffle_stats(df)
        )
        original_rewrite(target_table, df, *args)

    job.apply(make_events_for_all_users("2026-01-01 12:00:00"), 0)
    monkeypatch.setattr(PartitionedTable, "rewrite", record_shuffles_and_rewrite)
    with session_settings(spark, NO_SKEW_MITIGATION_CONF):
        job.apply(
            make_events_for_all_users("2026-01-01 12:30:00").filter("user_id < 200"), 1
        )
    assert collect_sorted_rows(job.read().groupBy("event_rows").count()) == [
        (1, 300),
        (2, 200),
    ]
    assert shuffle_row_counts == [700]


def test_batch_rewrites_other_date_partitions_only_for_merged_sessions(
    spark, tmp_path, monkeypatch
):
    job = SessionsStream(spark, str(tmp_path))
    original_rewrite = PartitionedTable.rewrite
    rewritten_partitions = []

    def record_partitions_and_rewrite(target_table, df, partitions, label):
        rewritten_partitions.extend(partitions)
        original_rewrite(target_table, df, partitions, label)

    long_session_timestamps = [
        f"2026-01-0{day} {hour:02}:{minute}:00"
        for day in "345"
        for hour in range(24)
        for minute in (10, 40)
    ]
    job.apply(make_events(spark, "2026-01-01 23:00:00", *long_session_timestamps), 0)
    monkeypatch.setattr(PartitionedTable, "rewrite", record_partitions_and_rewrite)
    job.apply(make_events(spark, "2026-01-02 00:05:00", "2026-01-02 23:40:00"), 1)
    assert rewritten_partitions == ["2026-01-02", "2026-01-05"]
    assert collect_sorted_rows(
        job.read(), "session_start", "session_end", "event_rows"
    ) == [
        ("2026-01-01 23:00:00", "2026-01-01 23:00:00", 1),
        ("2026-01-02 00:05:00", "2026-01-02 00:05:00", 1),
        ("2026-01-02 23:40:00", "2026-01-05 23:40:00", 145),
    ]


def test_max_batch_bytes_splits_backlog_into_batches(spark, tmp_path):
    job = UsageFactStream(spark, str(tmp_path / "job"))
    inbox = str(tmp_path / "inbox")
    for _ in range(3):
        append_to_inbox(make_events(spark, "2026-01-01 12:00:00"), inbox)
    query = job.start(inbox, max_batch_bytes=1)
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert collect_sorted_rows(job.read(), "event_rows") == [(3,)]


def test_uncommitted_files_from_interrupted_append_are_not_published(spark, tmp_path):
    df = table(spark, "n int, day date", (1, "2026-01-01"))
    df.write.partitionBy("day").parquet(
        str(tmp_path / "_temporary" / "0" / "task_202601010000_0001_m_000000")
    )

    target_table = PartitionedTable(spark, str(tmp_path), "n int, day date", "day")
    target_table.add_missing(df)
    assert collect_sorted_rows(target_table.read()) == [(1, "2026-01-01")]
