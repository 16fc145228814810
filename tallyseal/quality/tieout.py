"""Reconcile fact tables against the raw feeds.

Governed and golden values read the same fact tables, so comparing them cannot detect errors in those tables. These
reports cover that gap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from tallyseal.functions.exact import from_cents, sum_whole, to_cents
from tallyseal.operators.combine import full_outer_join, union_by_name
from tallyseal.operators.skew import skewed_lookup
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT
from tallyseal.sources.tables import TableProvider
from tallyseal.warehouse.facts import CHARGE_KEY


def tie_out_refunds(subscriptions: DataFrame, refunds: DataFrame) -> DataFrame:
    """Summarize refunds by month and netting outcome.

    A refund is ``applied`` once, ``multiplied`` by duplicate charges, or dropped because its subscription was only
    billed in a different month (``other_month``) or does not exist (``no_subscription``). ``source_amount`` is the
    total in the feed and ``fact_amount`` is the total applied to the fact table.
    """
    charges = subscriptions.filter("subscription_id IS NOT NULL").selectExpr(
        *CHARGE_KEY, "true AS is_charge"
    )
    refund_cents = refunds.select(
        *CHARGE_KEY, to_cents("coalesce(refund_amount, 0D)").alias("cents")
    )
    totals_by_key = (
        union_by_name([charges, refund_cents])
        .groupBy(*CHARGE_KEY)
        .agg(
            count("is_charge").alias("charges"),
            count("cents").alias("refunds"),
            F.sum("cents").alias("cents"),
        )
    )
    # After aggregation, each subscription has one row per distinct date, regardless of duplicates in the input.
    ever_billed = F.max("charges").over(Window.partitionBy("subscription_id")) > 0
    outcome_sql = """
        CASE
            WHEN matches = 1 THEN 'applied'
            WHEN matches > 1 THEN 'multiplied'
            WHEN ever_billed THEN 'other_month'
            ELSE 'no_subscription'
        END"""
    return (
        totals_by_key.withColumns(
            {
                "ever_billed": ever_billed,
                "matches": expr("nvl2(period_month, charges, 0)"),
            }
        )
        .filter("refunds > 0")
        .groupBy("period_month", expr(outcome_sql).alias("outcome"))
        .agg(
            F.sum("refunds").alias("refund_rows"),
            from_cents("sum(cents)").alias("source_amount"),
            from_cents("sum(cents * matches)").alias("fact_amount"),
        )
    )


def tie_out_facts(feeds: TableProvider, facts: TableProvider) -> DataFrame:
    """Compare each fact table's row count and total per date with the values expected from the feeds.

    Totals must match to the byte or cent. A ``FAIL`` indicates that the table is stale, was edited, or was merged or
    streamed incorrectly, and identifies the period to rebuild.
    """
    event_day = expr("CAST(event_ts AS DATE) AS day")
    daily_peaks = (
        feeds["usage_events"]
        .groupBy("user_id", event_day)
        .agg(F.max("storage_bytes").alias("peak"))
    )
    refund_totals = (
        feeds["refunds"]
        .groupBy(*CHARGE_KEY)
        .agg(F.sum(to_cents("refund_amount")).alias("credit"))
    )
    charges = skewed_lookup(feeds["subscriptions"], refund_totals, CHARGE_KEY)

    def summarize(
        df: DataFrame, fact_name: str, prefix: str, date_col: str, total: Column
    ) -> DataFrame:
        by_period = df.groupBy(
            lit(fact_name).alias("fact_name"), col(date_col).alias("period_start")
        )
        return by_period.agg(
            count("*").alias(f"{prefix}_rows"), total.alias(f"{prefix}_total")
        )

    control_totals = [
        summarize(daily_peaks, USAGE_FACT, "feed", "day", sum_whole("peak")),
        summarize(
            facts[USAGE_FACT],
            USAGE_FACT,
            "fact",
            "date_day",
            sum_whole("storage_bytes_day"),
        ),
        summarize(
            charges,
            REVENUE_FACT,
            "feed",
            "period_month",
            F.sum(to_cents("mrr_amount") - zeroifnull("credit")),
        ),
        summarize(
            facts[REVENUE_FACT],
            REVENUE_FACT,
            "fact",
            "month_start",
            F.sum(to_cents("net_amount")),
        ),
    ]
    divisor_sql = f"if(fact_name = '{REVENUE_FACT}', 100, 1)"
    return full_outer_join(control_totals, ["fact_name", "period_start"]).selectExpr(
        "fact_name",
        "period_start",
        "coalesce(feed_rows, 0) AS feed_rows",
        "coalesce(fact_rows, 0) AS fact_rows",
        f"double(feed_total) / {divisor_sql} AS feed_total",
        f"double(fact_total) / {divisor_sql} AS fact_total",
        "if(feed_rows <=> fact_rows AND feed_total <=> fact_total, 'PASS', 'FAIL') AS status",
    )
