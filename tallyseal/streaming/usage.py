"""Streaming jobs over usage events."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyseal.functions.periods import GRAINS, explode_periods, period_start
from tallyseal.operators.sessions import (
    SESSION_GAP_SECONDS,
    build_event_spans,
    merge_spans,
)
from tallyseal.sources.schemas import SCHEMAS, USAGE_FACT
from tallyseal.streaming.job import StreamJob, merge_batch_idempotently
from tallyseal.warehouse.staging import stage_usage_events

_SECONDS_PER_DAY = 86_400


class UsageFactStream(StreamJob):
    """Maintains the daily usage fact, tracking each row's source event count in ``event_rows``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._fact = self._table(
            USAGE_FACT,
            f"{SCHEMAS[USAGE_FACT]}, event_rows bigint",
            "date_day",
            "user_id",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events = stage_usage_events(batch_df).selectExpr(
            "user_id",
            "event_date AS date_day",
            "storage_bytes AS storage_bytes_day",
            "1L AS event_rows",
        )
        merge_batch_idempotently(
            self._fact, batch_id, self._roll_up(events), self._roll_up
        )

    def read(self) -> DataFrame:
        return self._fact.read()

    @staticmethod
    def _roll_up(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "date_day").agg(
            lit(1).alias("is_active"),
            F.max("storage_bytes_day").alias("storage_bytes_day"),
            F.sum("event_rows").alias("event_rows"),
        )


class DeduplicatedEventsStream(StreamJob):
    """Deduplicates staged events, however late a duplicate arrives. A modified version counts as a separate event."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = """event_id bigint, user_id bigint, event_ts timestamp_ntz, event_date date, event_type string,
            storage_bytes bigint"""
        self._events = self._table("stg_usage_events", schema, "event_date", "event_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.add_missing(stage_usage_events(batch_df))

    def read(self) -> DataFrame:
        return self._events.read()


class ActiveUsersStream(StreamJob):
    """Maintains exact daily, weekly and monthly active user counts.

    The distinct users of each period are stored, and counts are recomputed only for the periods a batch affects.
    """

    _METRICS = {"day": "dau", "week": "wau", "month": "mau"}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        members_schema = "grain string, metric_time date, user_id bigint"
        counts_schema = (
            "metric string, metric_time date, active_users bigint, month_start date"
        )
        self._members = self._table("members", members_schema, "metric_time", "grain")
        self._counts = self._table("active_users", counts_schema, "month_start")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        members = batch_df.dropna(subset=["user_id", "event_ts"]).select(
            explode_periods("event_ts", GRAINS), "user_id"
        )
        updated_counts = (
            self._members.read(self._members.add_missing(members))
            .groupBy(col("grain").alias("metric"), "metric_time")
            .agg(count("*").alias("active_users"))
            .withColumn("month_start", period_start("metric_time", "month"))
            .replace(self._METRICS, subset=["metric"])
        )
        merge_batch_idempotently(self._counts, batch_id, updated_counts, self._latest)

    def read(self) -> DataFrame:
        return self._counts.read().drop("month_start")

    @staticmethod
    def _latest(counts: DataFrame) -> DataFrame:
        """Return the latest count for each period. User sets only grow, so this is the maximum."""
        return counts.groupBy("metric", "metric_time", "month_start").agg(
            F.max("active_users").alias("active_users")
        )


class SessionsStream(StreamJob):
    """Maintains usage sessions, partitioned by end date. A late event may extend a session or merge two."""

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> None:
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds
        schema = """user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_rows bigint,
            peak_bytes bigint, end_date date"""
        self._sessions = self._table("sessions", schema, "end_date", "user_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spans = self._filed(build_event_spans(batch_df, self._gap_seconds))
        merge_batch_idempotently(
            self._sessions, batch_id, spans, self._merge, self._reach
        )

    def read(self) -> DataFrame:
        return self._sessions.read().drop("end_date")

    def _merge(self, spans: DataFrame) -> DataFrame:
        """Merge spans into sessions, leaving sessions with no adjacent new span unchanged.

        Requires one shuffle by user. The number of spans per user is bounded by the time range.
        """
        return self._filed(merge_spans(spans, self._gap_seconds).drop("session_no"))

    def _reach(self, spans: DataFrame) -> set[str]:
        """Return the date partitions of the new spans and of stored sessions close enough to merge with them."""
        days = self._sessions.partitions_of(spans)
        if not days:
            return days
        # A new span is at most one gap long, so any session it merges with is within two gaps of its date. The scan
        # skips earlier dates by partition pruning, and later ones by the files' min statistics on session_start.
        margin = math.ceil(2 * self._gap_seconds / _SECONDS_PER_DAY)
        date_filter = " OR ".join(
            f"end_date >= DATE '{day}' - {margin} AND session_start < to_timestamp_ntz(DATE '{day}' + {margin + 1})"
            for day in sorted(days)
        )
        # The new spans' partitions are always rewritten, so only search sessions in other partitions.
        candidates = (
            self._sessions.read()
            .filter(date_filter)
            .filter(~col("end_date").cast("string").isin(*days))
        )
        # Overlapping intervals share a day, so use it as a join key. A user has at most a few dozen sessions per day.
        by_day = candidates.selectExpr(
            "*", "explode(sequence(date(session_start), end_date)) AS day"
        )
        candidate_days = [
            day
            for (day,) in by_day.select("day")
            .distinct()
            .selectExpr("string(day)")
            .collect()
        ]
        if not candidate_days:
            return days
        gap = f"INTERVAL {self._gap_seconds} SECONDS"
        bounds = (
            spans.selectExpr(
                "user_id",
                f"session_start - {gap} AS earliest",
                f"session_end + {gap} AS latest",
            )
            .selectExpr("*", "explode(sequence(date(earliest), date(latest))) AS day")
            .filter(col("day").cast("string").isin(candidate_days))
            .groupBy("user_id", "day")
            .agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
        )
        matched = by_day.join(bounds, ["user_id", "day"]).filter(
            "session_end >= earliest AND session_start <= latest"
        )
        return days | self._sessions.partitions_of(matched)

    @staticmethod
    def _filed(spans: DataFrame) -> DataFrame:
        return spans.withColumn("end_date", col("session_end").cast("date"))
