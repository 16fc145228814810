"""Queries that backfill each streaming job from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyseal.settings import DEFAULT_PERIOD
from tallyseal.sources.scratch import new_scratch_path
from tallyseal.sources.tables import TableFolder
from tallyseal.streaming.backfill import backfill
from tallyseal.streaming.job import StreamJob
from tallyseal.streaming.load_checks import LoadChecksStream
from tallyseal.streaming.revenue import NetRevenueStream
from tallyseal.streaming.usage import (
    ActiveUsersStream,
    DeduplicatedEventsStream,
    SessionsStream,
    UsageFactStream,
)


def stream_usage_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily usage fact built by the streaming job, with each event row counted exactly once."""
    return _run_backfill(
        UsageFactStream(spark, new_scratch_path(spark, "usage-fact-stream")), data_dir
    )


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts from the streaming job."""
    return _run_backfill(
        ActiveUsersStream(spark, new_scratch_path(spark, "active-users-stream")),
        data_dir,
    )


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged events with duplicate deliveries removed."""
    return _run_backfill(
        DeduplicatedEventsStream(spark, new_scratch_path(spark, "events-stream")),
        data_dir,
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage sessions, merging any that are connected by late-arriving events."""
    return _run_backfill(
        SessionsStream(spark, new_scratch_path(spark, "sessions-stream")), data_dir
    ).drop("peak_bytes")


def stream_net_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gross and net revenue from the charge and refund streams."""
    return _run_backfill(
        NetRevenueStream(spark, new_scratch_path(spark, "revenue-stream")), data_dir
    )


def stream_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality and freshness results for each daily load of usage events."""
    users = TableFolder(spark, data_dir)["users"]
    return _run_backfill(
        LoadChecksStream(spark, new_scratch_path(spark, "load-checks-stream"), users),
        data_dir,
    )


def _run_backfill(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(
        job, TableFolder(job.spark, data_dir), f"{job.folder}/inbox", DEFAULT_PERIOD
    )
