"""Daily monitors for data volume, late-arriving data and fact table freshness.

Each monitor aggregates to daily grain first, so later steps scale with the number of days, not the data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyseal.operators.combine import union_by_name
from tallyseal.settings import (
    DAILY_RUN_HOUR,
    DEFAULT_LIMITS,
    GateLimits,
    ReportingPeriod,
)
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT
from tallyseal.warehouse.dimensions import time_spine
from tallyseal.warehouse.staging import filter_events_by_date


def monitor_daily_volume(
    events: DataFrame, period: ReportingPeriod, baseline_days: int = 7, factor: int = 2
) -> DataFrame:
    """Compare each calendar day's row count with the average of the preceding ``baseline_days`` days.

    A day is ``LOW`` or ``HIGH`` if it deviates by more than ``factor`` times, and ``SKIP`` until a full baseline exists.
    """
    # Explode each daily count to its own date and to the later dates whose baseline includes it.
    counts = (
        filter_events_by_date(events, period.first_day, period.last_day)
        .groupBy("event_date")
        .agg(count("*").alias("n"))
        .selectExpr(
            "n",
            f"posexplode(sequence(event_date, event_date + {baseline_days})) AS (days_ago, date_day)",
        )
    )
    has_baseline = f"datediff(date_day, DATE '{period.first_day}') >= {baseline_days}"
    daily_volume = (
        union_by_name(
            [
                counts.filter(col("date_day") <= period.last_day),
                time_spine(events.sparkSession, period),
            ]
        )
        .groupBy("date_day")
        .agg(
            expr("sum(if(days_ago = 0, n, 0)) AS row_count"),
            expr(
                f"if({has_baseline}, sum(if(days_ago > 0, n, 0)), NULL) AS earlier_rows"
            ),
        )
    )
    # Use integer arithmetic so that a count exactly on a threshold passes.
    status = f"""
        CASE
            WHEN earlier_rows IS NULL THEN 'SKIP'
            WHEN row_count * {baseline_days * factor} < earlier_rows THEN 'LOW'
            WHEN row_count * {baseline_days} > earlier_rows * {factor} THEN 'HIGH'
            ELSE 'PASS'
        END"""
    return daily_volume.selectExpr(
        "date_day",
        "row_count",
        f"earlier_rows / {baseline_days} AS baseline",
        f"{status} AS status",
    )


def profile_late_arrivals(
    events: DataFrame, run_hour: int = DAILY_RUN_HOUR
) -> DataFrame:
    """For each event date, count the rows that missed the next day's run and the extra runs to reach 99% completeness."""
    # The cutoff is inclusive: a row loaded exactly at the run hour is included in that run.
    last_missed_run = (
        f"CAST(loaded_at - INTERVAL {run_hour} HOURS - INTERVAL 1 MICROSECOND AS DATE)"
    )
    histogram = (
        events.filter("event_ts IS NOT NULL")
        .selectExpr(
            "CAST(event_ts AS DATE) AS event_date",
            f"{last_missed_run} AS last_missed_run",
        )
        .groupBy(
            "event_date",
            expr("greatest(0L, datediff(last_missed_run, event_date)) AS runs_missed"),
        )
        .agg(count("*").alias("n"))
    )
    date_window = Window.partitionBy("event_date")
    reached_p99 = (
        F.sum("n").over(date_window.orderBy("runs_missed")) * 100
        >= F.sum("n").over(date_window) * 99
    )
    return (
        histogram.withColumn("settled", reached_p99)
        .groupBy("event_date")
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(if(runs_missed > 0, n, 0)) AS late_rows"),
            expr("max(runs_missed) AS max_runs_missed"),
            expr("min(if(settled, runs_missed, NULL)) AS runs_to_99_pct"),
        )
    )


def replay_freshness(
    events: DataFrame,
    subscriptions: DataFrame,
    period: ReportingPeriod,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Evaluate the freshness gate for each fact table as of each calendar day, using only rows loaded by that day.

    A fact row exists from its earliest load onward, so cumulative aggregates avoid rebuilding the facts for each day.
    """
    usage_rows = (
        events.groupBy("user_id", expr("CAST(event_ts AS DATE) AS fact_date"))
        .agg(F.min("loaded_at").alias("loaded_at"))
        .selectExpr(f"'{USAGE_FACT}' AS source_name", "fact_date", "loaded_at")
    )
    revenue_rows = subscriptions.selectExpr(
        f"'{REVENUE_FACT}'", "period_month", "loaded_at"
    )
    first_seen = expr(f"greatest(CAST(loaded_at AS DATE), DATE '{period.first_day}')")
    date_spine = time_spine(events.sparkSession, period).selectExpr(
        "date_day AS as_of",
        f"explode(array('{USAGE_FACT}', '{REVENUE_FACT}')) AS source_name",
    )
    daily_loads = (
        union_by_name(
            [usage_rows.union(revenue_rows).withColumn("as_of", first_seen), date_spine]
        )
        .filter(f"as_of <= DATE '{period.last_day}'")
        .groupBy("as_of", "source_name")
        .agg(F.max("fact_date").alias("latest"), count("loaded_at").alias("new_rows"))
    )

    cumulative_window = Window.partitionBy("source_name").orderBy("as_of")
    max_lag_days = f"if(source_name = '{USAGE_FACT}', {limits.daily_lag_days}, {limits.monthly_lag_days})"
    return (
        daily_loads.select(
            "as_of",
            "source_name",
            F.max("latest").over(cumulative_window).alias("max_event_date"),
            F.sum("new_rows").over(cumulative_window).alias("row_count"),
        )
        .selectExpr("*", "CAST(datediff(as_of, max_event_date) AS BIGINT) AS lag_days")
        .selectExpr("*", f"if(lag_days <= {max_lag_days}, 'PASS', 'FAIL') AS status")
    )
