"""Predefined queries over the CSV line archive."""

from pyspark.sql import DataFrame, SparkSession

from tallyseal.feeds.archive import parse_archived_feed, restore_files
from tallyseal.feeds.loader import load_feeds
from tallyseal.sources.scratch import new_scratch_path
from tallyseal.sources.tables import TableFolder
from tallyseal.warehouse import staging


def load_csv_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and load the archived files, and return the per-file load report."""
    scratch_dir = new_scratch_path(spark, "csv-load")
    restore_files(TableFolder(spark, data_dir)["feed_lines"], f"{scratch_dir}/csv")
    return load_feeds(spark, f"{scratch_dir}/csv", f"{scratch_dir}/tables")[
        "load_report"
    ]


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the users feed as typed rows."""
    return staging.stage_users(_read_archived_feed(spark, data_dir, "users"))


def stg_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the usage feed as typed rows, with the event date added."""
    return staging.stage_usage_events(
        _read_archived_feed(spark, data_dir, "usage_events")
    )


def stg_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the subscriptions feed as typed rows."""
    return staging.stage_subscriptions(
        _read_archived_feed(spark, data_dir, "subscriptions")
    )


def stg_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the refunds feed as typed rows."""
    return staging.stage_refunds(_read_archived_feed(spark, data_dir, "refunds"))


def _read_archived_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return parse_archived_feed(TableFolder(spark, data_dir)["feed_lines"], feed)
