"""Sessionization: group each user's events into sessions where consecutive events are at most a given gap apart.

A *span* is a partial session: ``user_id``, ``session_start``, ``session_end``, ``event_rows`` and ``peak_bytes``.
Events are pre-aggregated into spans before sorting. A complete session is also a valid span, so the same merge
logic handles both a full rebuild and a stream with late-arriving events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, floor

from tallyseal.functions.periods import wall_clock_seconds

SESSION_GAP_SECONDS = 1800


def build_event_spans(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate events into one span per user and time bucket of ``gap_seconds``.

    A user's events in the same bucket always belong to the same session. Output per user is bounded regardless of
    event volume: at most 48 rows a day for a 30-minute gap.
    """
    return (
        events.dropna(subset=["user_id", "event_ts"])
        .groupBy(
            "user_id", floor(wall_clock_seconds("event_ts") / gap_seconds).alias("slot")
        )
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            count("*").alias("event_rows"),
            F.max("storage_bytes").alias("peak_bytes"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's spans that overlap or fall within the gap, and number the sessions chronologically."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_session = f"active_until IS NULL OR session_start > active_until + INTERVAL {gap_seconds} SECONDS"
    return (
        spans.withColumn("active_until", F.max("session_end").over(preceding_window))
        .withColumn("session_no", count_if(expr(is_new_session)).over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_rows").alias("event_rows"),
            F.max("peak_bytes").alias("peak_bytes"),
        )
    )
