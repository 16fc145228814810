"""Streaming data quality checks for usage events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyseal.functions.periods import period_start
from tallyseal.settings import DEFAULT_LIMITS, GateLimits
from tallyseal.streaming.job import StreamJob, merge_batch_idempotently

_COUNT_COLUMNS = ("row_count", "null_rows", "orphan_rows", "future_rows")


class LoadChecksStream(StreamJob):
    """Check each load date for nulls, unknown users, event times later than the load time, and freshness lag."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        users: DataFrame,
        limits: GateLimits = DEFAULT_LIMITS,
    ) -> None:
        super().__init__(spark, folder)
        self._known_users = users.selectExpr("user_id", "true AS is_known").distinct()
        self._limits = limits
        schema = f"load_date date, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, latest date, load_month date"
        self._tallies = self._table("load_tallies", schema, "load_month", "load_date")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by load date and user so that high-volume users do not skew the join.
        user_counts = batch_df.groupBy(
            period_start("loaded_at", "day").alias("load_date"), "user_id"
        ).agg(
            expr("count(*) AS row_count"),
            expr(
                "count_if(event_id IS NULL OR user_id IS NULL OR event_ts IS NULL) AS null_rows"
            ),
            expr("count_if(event_ts > loaded_at) AS future_rows"),
            expr(
                "max(if(event_ts <= loaded_at, CAST(event_ts AS DATE), NULL)) AS latest"
            ),
        )
        orphan_count = expr(
            "if(user_id IS NOT NULL AND is_known IS NULL, row_count, 0)"
        )
        batch_counts = user_counts.join(
            self._known_users, "user_id", "left"
        ).withColumn("orphan_rows", orphan_count)
        merge_batch_idempotently(
            self._tallies, batch_id, self._add_up(batch_counts), self._add_up
        )

    def read(self) -> DataFrame:
        pass_condition = f"null_rows + orphan_rows + future_rows = 0 AND lag_days <= {self._limits.daily_lag_days}"
        daily_counts = self._tallies.read().selectExpr(
            "load_date",
            *_COUNT_COLUMNS,
            "bigint(datediff(load_date, latest)) AS lag_days",
        )
        return daily_counts.selectExpr(
            "*", f"if({pass_condition}, 'PASS', 'FAIL') AS status"
        )

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        daily_counts = counts.groupBy("load_date").agg(
            *sum_exprs, F.max("latest").alias("latest")
        )
        return daily_counts.withColumn("load_month", period_start("load_date", "month"))
