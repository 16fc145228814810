"""Compute monthly net revenue from streams of charges and refunds that can arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyseal.functions.exact import from_cents, to_cents
from tallyseal.functions.periods import period_start
from tallyseal.streaming.job import StreamJob, merge_batch_idempotently
from tallyseal.warehouse.facts import CHARGE_KEY


class NetRevenueStream(StreamJob):
    """Aggregate both streams into one ledger row per charge key, retaining refunds until their charge arrives.

    The ledger stores cents as wide decimals because a batch that overflowed would fail again on every restart.
    """

    feeds = ("subscriptions", "refunds")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        ledger_schema = """subscription_id bigint, period_month date, month_start date, charge_rows bigint,
            charged decimal(38, 0), refunded decimal(38, 0)"""
        monthly_schema = "month_start date, charge_rows bigint, gross_mrr double, refund_total double, net_mrr double"
        self._ledger = self._table(
            "ledger", ledger_schema, "month_start", "subscription_id"
        )
        self._months = self._table("net_mrr", monthly_schema, "month_start")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = batch_df.filter("period_month IS NOT NULL").select(
            *CHARGE_KEY,
            period_start("period_month", "month").alias("month_start"),
            expr("nvl2(mrr_amount, 1L, 0L) AS charge_rows"),
            to_cents("mrr_amount").alias("charged"),
            to_cents("nvl2(subscription_id, refund_amount, NULL)").alias("refunded"),
        )
        affected_months = merge_batch_idempotently(
            self._ledger, batch_id, self._add_up(entries), self._add_up
        )

        # For consistency with the revenue fact, refunds are applied in full to each duplicate of a charge.
        refund_total_sql = "sum(refunded * charge_rows)"
        monthly_revenue = (
            self._ledger.read(affected_months)
            .filter("charge_rows > 0")
            .groupBy("month_start")
            .agg(
                F.sum("charge_rows").alias("charge_rows"),
                from_cents("sum(charged)").alias("gross_mrr"),
                from_cents(refund_total_sql).alias("refund_total"),
                from_cents(f"sum(charged) - {refund_total_sql}").alias("net_mrr"),
            )
        )
        self._months.replace(monthly_revenue)

    def read(self) -> DataFrame:
        return self._months.read()

    @staticmethod
    def _add_up(entries: DataFrame) -> DataFrame:
        sum_exprs = (
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("charge_rows", "charged", "refunded")
        )
        return entries.groupBy(*CHARGE_KEY, "month_start").agg(*sum_exprs)
