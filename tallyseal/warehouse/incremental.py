"""Incremental tables that merge one load at a time instead of being fully rebuilt.

Each merge keeps a maximum or the latest row, so merges are idempotent and order-independent, and a merge interrupted
at any point can be recovered by rerunning it. Only the partitions affected by a load are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyseal.functions.periods import period_start
from tallyseal.operators.combine import union_by_name
from tallyseal.operators.versions import get_latest_per_key
from tallyseal.sources.partitioned import PartitionedTable
from tallyseal.sources.schemas import (
    FEED_FIELDS,
    ID_COLUMN,
    REVENUE_FACT,
    SCHEMAS,
    USAGE_FACT,
)
from tallyseal.sources.tables import TableFolder
from tallyseal.warehouse.facts import apply_refunds


def _prepare_load_rows(
    load_df: DataFrame, feed: str, date_col: str, partition_col: str
) -> DataFrame:
    """Drop rows with a null ID and select the feed columns, load time and month partition column."""
    month = period_start(date_col, "month").alias(partition_col)
    return load_df.dropna(subset=[ID_COLUMN[feed]]).select(
        *FEED_FIELDS[feed], "loaded_at", month
    )


def _get_affected_partitions(
    table: PartitionedTable, load_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the partition values of the incoming rows and of the stored rows they may replace.

    Both are needed because an update can move a row between partitions. Only the key column is read from storage.
    """
    matched_df = table.read().join(
        load_df.select(key_col).distinct(), key_col, "left_semi"
    )
    return union_by_name(df.select(table.partition_by) for df in (load_df, matched_df))


class IncrementalUsageFact:
    """Incremental daily usage fact, with each row's latest load time in ``updated_at``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{SCHEMAS[USAGE_FACT]}, updated_at timestamp_ntz"
        path = TableFolder(spark, folder).path(USAGE_FACT)
        self._table = PartitionedTable(spark, path, schema, "date_day", ("user_id",))

    def merge(self, events: DataFrame) -> None:
        """Merge a load of events into their event-date partitions, however late they arrive."""
        load_df = events.selectExpr(
            "user_id",
            "CAST(event_ts AS DATE) AS date_day",
            "1 AS is_active",
            "storage_bytes AS storage_bytes_day",
            "loaded_at AS updated_at",
        )
        self._table.recover()
        days = self._table.partitions_of(load_df)
        max_aggs = [
            F.max(name).alias(name)
            for name in ("is_active", "storage_bytes_day", "updated_at")
        ]
        merged_df = (
            self._table.read(days)
            .unionByName(load_df)
            .groupBy("user_id", "date_day")
            .agg(*max_aggs)
        )
        self._table.rewrite(merged_df, days)

    def read(self) -> DataFrame:
        return self._table.read()


class IncrementalUserDimension:
    """User dimension holding the latest row per user, partitioned by signup month. No history is kept (SCD type 1)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{SCHEMAS['users']}, signup_month date"
        path = TableFolder(spark, folder).path("dim_user")
        self._table = PartitionedTable(
            spark, path, schema, "signup_month", ("user_id",)
        )

    def merge(self, users: DataFrame) -> None:
        """Upsert a load of users, keeping each user's latest row in full. Rows with a null ID are ignored."""
        load_df = _prepare_load_rows(users, "users", "signup_date", "signup_month")
        self._table.recover()
        months = self._table.partitions_of(
            _get_affected_partitions(self._table, load_df, "user_id")
        )
        self._table.rewrite(
            get_latest_per_key(
                self._table.read(months).unionByName(load_df), "user_id"
            ),
            months,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("signup_month")


class IncrementalRevenueFact:
    """Incremental revenue fact holding the latest version of each charge, net of the latest versions of its refunds.

    Refunds are stored in a separate table because one may arrive before its charge or be reassigned to another. A
    refund only matches a charge in the same month, so each month is restated from its own partitions alone.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = TableFolder(spark, folder).path
        fact_schema = (
            f"{SCHEMAS[REVENUE_FACT]}, loaded_at timestamp_ntz, billing_month date"
        )
        refund_schema = f"{SCHEMAS['refunds']}, billing_month date"
        self._fact = PartitionedTable(
            spark,
            path(REVENUE_FACT),
            fact_schema,
            "billing_month",
            ("subscription_id",),
        )
        self._refunds = PartitionedTable(
            spark,
            path("current_refunds"),
            refund_schema,
            "billing_month",
            ("refund_id",),
        )

    def merge(self, subscriptions: DataFrame, refunds: DataFrame) -> None:
        """Upsert a load of charges and refunds, and restate every affected month, however old."""
        new_charges = _prepare_load_rows(
            subscriptions, "subscriptions", "period_month", "billing_month"
        )
        new_refunds = _prepare_load_rows(
            refunds, "refunds", "period_month", "billing_month"
        )
        self._fact.recover()
        self._refunds.recover()
        charge_months = _get_affected_partitions(
            self._fact, new_charges, "subscription_id"
        )
        months = self._fact.partitions_of(
            charge_months.union(
                _get_affected_partitions(self._refunds, new_refunds, "refund_id")
            )
        )

        stored_charges = self._fact.read(months).withColumnRenamed(
            "month_start", "period_month"
        )
        charges = get_latest_per_key(
            new_charges.union(stored_charges.select(*new_charges.columns)),
            "subscription_id",
        )
        current_refunds = get_latest_per_key(
            new_refunds.unionByName(self._refunds.read(months)), "refund_id"
        )

        # Write the fact first: until the refunds are rewritten, a retry can still find the months they moved out of.
        restated = apply_refunds(charges, current_refunds).withColumnRenamed(
            "period_month", "month_start"
        )
        self._fact.rewrite(restated, months)
        self._refunds.rewrite(current_refunds, months)

    def read(self) -> DataFrame:
        return self._fact.read().drop("loaded_at", "billing_month")
