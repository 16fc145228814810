"""User engagement analytics: rolling active users, cohort retention, the signup funnel and top users by storage.

Events are always aggregated to user-day or user-week grain before a join or window. This limits skew: the rows per
user are bounded by the length of the calendar, regardless of event volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    lead,
    least,
    lit,
    row_number,
)

from tallyseal.functions.exact import sum_whole
from tallyseal.functions.periods import period_start
from tallyseal.operators.combine import union_by_name
from tallyseal.settings import ReportingPeriod
from tallyseal.warehouse.dimensions import get_latest_users, time_spine
from tallyseal.warehouse.facts import usage_fact
from tallyseal.warehouse.staging import filter_events_by_date


def rolling_actives(
    events: DataFrame, period: ReportingPeriod, windows: Sequence[int]
) -> DataFrame:
    """Count exact distinct users over the trailing ``n`` days as ``active_<n>d``, per calendar day and window length.

    A user counts toward a window if their latest active day falls in it, and an active day remains the latest until
    their next one. Users are pre-aggregated by these two dates, so only the counts, not the user rows, are exploded
    across the days of the window.
    """
    max_window = max(windows)
    start_date = period.first_day - timedelta(days=max_window - 1)
    days = (
        filter_events_by_date(events, start_date, period.last_day)
        .select("user_id", "event_date")
        .dropna()
        .distinct()
    )
    next_active_day = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    recency_counts = (
        days.withColumn(
            "days_as_latest",
            least(datediff(next_active_day, "event_date"), lit(max_window)),
        )
        .groupBy("event_date", "days_as_latest")
        .agg(count("*").alias("users"))
        .selectExpr("*", "explode(sequence(0, days_as_latest - 1)) AS days_ago")
        .selectExpr("date_add(event_date, days_ago) AS date_day", "days_ago", "users")
    )
    return (
        union_by_name([recency_counts, time_spine(events.sparkSession, period)])
        .filter(col("date_day").between(period.first_day, period.last_day))
        .groupBy("date_day")
        .agg(
            *(
                expr(f"sum(if(days_ago < {n}, users, 0)) AS active_{n}d")
                for n in windows
            )
        )
    )


def weekly_cohort_retention(
    users: DataFrame, events: DataFrame, period: ReportingPeriod
) -> DataFrame:
    """Compute the share of each weekly signup cohort that was active in each calendar week from signup onward.

    Uses each user's earliest signup date and ignores activity before it.
    """
    signups = (
        users.dropna(subset=["user_id", "signup_date"])
        .groupBy("user_id")
        .agg(F.min("signup_date").alias("signup"))
        .withColumn("cohort_week", period_start("signup", "week"))
    )
    user_weeks = (
        filter_events_by_date(events, period.first_day, period.last_day)
        .groupBy("user_id", period_start("event_date", "week").alias("activity_week"))
        .agg(F.max("event_date").alias("last_seen"))
    )
    active = (
        user_weeks.join(signups, "user_id")
        .filter("last_seen >= signup")
        .groupBy("cohort_week", "activity_week")
    )

    weeks_sql = f"sequence(trunc(DATE '{period.first_day}', 'week'), DATE '{period.last_day}', INTERVAL 7 DAYS)"
    cohorts = signups.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    spine = cohorts.selectExpr("*", f"explode({weeks_sql}) AS activity_week").filter(
        "activity_week >= cohort_week"
    )
    return spine.join(
        active.count(), ["cohort_week", "activity_week"], "left"
    ).selectExpr(
        "cohort_week",
        "activity_week",
        "int(datediff(activity_week, cohort_week) DIV 7) AS week_no",
        "cohort_size",
        "coalesce(count, 0) AS active_users",
        "coalesce(count, 0) / cohort_size AS retention",
    )


def signup_funnel(
    users: DataFrame,
    events: DataFrame,
    subscriptions: DataFrame,
    activation_days: int = 7,
) -> DataFrame:
    """Count signups, activations and paid conversions per signup month and acquisition channel.

    A user is activated if active within their first ``activation_days`` days, and converted if they paid in the
    signup month or the next.
    """
    activity = events.select(
        "user_id", period_start("event_ts", "day").alias("used_on")
    )
    charges = subscriptions.filter("mrr_amount > 0")
    payments = charges.select(
        "user_id", period_start("period_month", "month").alias("paid_in")
    )
    signups = (
        get_latest_users(users)
        .filter("signup_date IS NOT NULL")
        .withColumn("signup_month", period_start("signup_date", "month"))
    )
    funnel_flags = (
        signups.join(union_by_name([activity, payments]).distinct(), "user_id", "left")
        .groupBy("user_id", "signup_month", "acquisition_channel")
        .agg(
            expr(
                f"bool_or(datediff(used_on, signup_date) BETWEEN 0 AND {activation_days - 1}) AS used"
            ),
            expr(
                "bool_or(paid_in IN (signup_month, add_months(signup_month, 1))) AS paid"
            ),
        )
    )
    return funnel_flags.groupBy("signup_month", "acquisition_channel").agg(
        expr("count(*) AS signups"),
        expr("count_if(used) AS activated"),
        expr("count_if(paid) AS converted"),
        expr("count_if(used AND paid) AS activated_and_converted"),
        expr("count_if(paid) / count(*) AS conversion_rate"),
    )


def daily_storage(events: DataFrame) -> DataFrame:
    """Build the usage fact from events with a non-null user, timestamp and storage size, and add ``week_start``."""
    valid_events = events.dropna(subset=["user_id", "event_ts", "storage_bytes"])
    return usage_fact(valid_events).withColumn(
        "week_start", period_start("date_day", "week")
    )


def top_users_by_storage(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's top users by active storage, with their share of the total. Ties go to the lowest user id."""
    user_days = daily_storage(events)
    user_weeks = user_days.groupBy("week_start", "user_id").agg(
        F.sum("storage_bytes_day").alias("week_bytes")
    )
    weekly_totals = user_weeks.groupBy("week_start").agg(
        sum_whole("week_bytes").cast("double").alias("all_bytes")
    )
    # Spark applies this rank limit in each task before the shuffle, so no single task sorts all of a week's users.
    rank = row_number().over(
        Window.partitionBy("week_start").orderBy(desc("week_bytes"), "user_id")
    )
    top_users = user_weeks.withColumn("position", rank).filter(f"position <= {top_n}")
    return top_users.join(weekly_totals, "week_start").selectExpr(
        "week_start",
        "position",
        "user_id",
        "week_bytes",
        "try_divide(week_bytes, all_bytes) AS share",
    )
