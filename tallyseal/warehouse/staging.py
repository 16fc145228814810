"""Staging layer. Standardizes column names and types without filtering, deduplicating or filling nulls."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyseal.sources.schemas import FEED_FIELDS


def _cast_to_feed_schema(df: DataFrame, feed: str) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in FEED_FIELDS[feed].items()
        )
    )


def stage_users(users: DataFrame) -> DataFrame:
    """Cast users to the feed schema, preserving case and whitespace in strings."""
    return _cast_to_feed_schema(users, "users")


def stage_usage_events(events: DataFrame) -> DataFrame:
    """Cast events to the feed schema and derive ``event_date``."""
    return _cast_to_feed_schema(events, "usage_events").selectExpr(
        "event_id",
        "user_id",
        "event_ts",
        "CAST(event_ts AS DATE) AS event_date",
        "event_type",
        "storage_bytes",
    )


def stage_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Cast monthly charges to the feed schema. Mid-month dates are not truncated, so checks can detect them."""
    return _cast_to_feed_schema(subscriptions, "subscriptions")


def stage_refunds(refunds: DataFrame) -> DataFrame:
    """Cast refunds to the feed schema, keeping negative refunds and those with no matching charge."""
    return _cast_to_feed_schema(refunds, "refunds")


def filter_events_by_date(
    events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return staged events in an inclusive date range. The bounds are pushed down as timestamp predicates."""
    in_range = f"event_ts >= TIMESTAMP_NTZ '{first_day}' AND event_ts < TIMESTAMP_NTZ '{last_day + timedelta(days=1)}'"
    return stage_usage_events(events).filter(in_range)
