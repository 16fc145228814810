"""Revenue breakdowns and MRR movements. Window functions run on user-month aggregates, never on raw rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lead,
    lit,
    when,
)

from tallyseal.functions.exact import from_cents, sum_money, to_cents
from tallyseal.functions.periods import period_start
from tallyseal.operators.combine import union_by_name


def plan_report(revenue: DataFrame, dim_plan: DataFrame) -> DataFrame:
    """Compute paying users, gross and net revenue and refund rate per month and plan.

    Plans missing from ``dim_plan`` are kept with null attributes.
    """
    sums = {
        "gross_mrr": "mrr_amount",
        "refund_total": "refund_amount",
        "net_mrr": "net_amount",
    }
    plan_months = (
        revenue.dropna(subset=["month_start", "mrr_amount"])
        .groupBy(period_start("month_start", "month").alias("month_start"), "plan_id")
        .agg(
            count_distinct("user_id").alias("paying_users"),
            *(sum_money(sums[name]).alias(name) for name in sums),
        )
    )
    return plan_months.join(dim_plan, "plan_id", "left").selectExpr(
        "month_start",
        *dim_plan.columns,
        "paying_users",
        *sums,
        "try_divide(refund_total, gross_mrr) AS refund_rate",
        "try_divide(net_mrr, paying_users) AS net_per_payer",
    )


def segment_report(
    events: DataFrame, revenue: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute monthly metrics by country and channel, with subtotals. ``users`` must have one row per user.

    Each user belongs to exactly one segment, so distinct counts are additive once the data is at user-month grain.
    """
    usage = events.select(
        "user_id",
        period_start("event_ts", "month").alias("month_start"),
        lit(1).alias("used"),
    )
    charges = revenue.select(
        "user_id",
        period_start("month_start", "month").alias("month_start"),
        lit(1).alias("billed"),
        to_cents("net_amount").alias("cents"),
    )
    user_months = (
        union_by_name([usage, charges])
        .filter("month_start IS NOT NULL")
        .groupBy("user_id", "month_start")
        .agg(
            expr("nvl2(user_id, max(used), 0) AS mau"),
            expr("nvl2(user_id, max(billed), 0) AS paying_users"),
            expr("sum(cents) AS cents"),
        )
    )

    totals = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("mau", "paying_users", "cents")
    ]
    month = "month_start"
    country = "country"
    channel = "acquisition_channel"
    segments = (
        user_months.join(users, "user_id", "left")
        .groupBy(month, country, channel)
        .agg(*totals)
    )
    grouping_sets = [
        [month, country, channel],
        [month, country],
        [month, channel],
        [month],
    ]
    level = expr(
        f"array('both', 'country', 'channel', 'total')[grouping({country}) * 2 + grouping({channel})]"
    )
    return (
        segments.groupingSets(grouping_sets, month, country, channel)
        .agg(level.alias("level"), *totals)
        .select(
            month,
            "level",
            country,
            channel,
            "mau",
            "paying_users",
            from_cents("cents").alias("net_mrr"),
        )
        .selectExpr("*", "try_divide(paying_users, mau) AS paid_conversion")
    )


def billing_spine(revenue: DataFrame) -> DataFrame:
    """Build a gap-filled monthly spine from each user's first billed month to their last.

    ``spell_no`` numbers each run of consecutive billed months.
    """
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    is_consecutive = (
        lag("month_start").over(user_window).eqNullSafe(add_months("month_start", -1))
    )
    billed_months = _aggregate_user_months(revenue).withColumns(
        {
            "first_month": F.min("month_start").over(user_window),
            "next_billed": lead("month_start").over(user_window),
            "spell_no": count_if(~is_consecutive).over(user_window),
        }
    )
    # Fill gaps by exploding each billed month into itself and the unbilled months that follow it.
    months_covered = "coalesce(int(months_between(next_billed, month_start)), 1)"
    return billed_months.selectExpr(
        "*", f"explode(sequence(0, {months_covered} - 1)) AS later"
    ).selectExpr(
        "user_id",
        "add_months(month_start, later) AS month_start",
        "if(later = 0, charge_rows, 0) AS charge_rows",
        "if(later = 0, double(cents), 0) / 100 AS net_amount",
        "int(months_between(month_start, first_month)) + later AS tenure_month",
        "if(later = 0, int(spell_no), NULL) AS spell_no",
    )


def revenue_bridge(revenue: DataFrame) -> DataFrame:
    """Break down month-over-month MRR changes into new, reactivation, expansion, contraction and churn.

    Negative user-month net amounts are clamped to 0. Months with no billing still get a row.
    """
    user_window = Window.partitionBy("user_id").orderBy("month_start")

    def adjacent_month_amount(offset: int) -> Column:
        is_adjacent = lead("month_start", offset).over(user_window) == add_months(
            "month_start", offset
        )
        return when(is_adjacent, lead("now", offset).over(user_window)).otherwise(0)

    user_mrr = _aggregate_user_months(revenue).selectExpr(
        "user_id", "month_start", "greatest(cents, 0) AS now"
    )
    paid_before = (
        F.max("now").over(user_window.rowsBetween(Window.unboundedPreceding, -1)) > 0
    )
    with_adjacent = user_mrr.withColumns(
        {
            "before": adjacent_month_amount(-1),
            "after": adjacent_month_amount(1),
            "paid_before": paid_before,
        }
    )
    movements = {
        "new": "if(paid_before, 0, now)",
        "reactivated": "if(paid_before AND before = 0, now, 0)",
        "expansion": "if(before > 0 AND now > before, now - before, 0)",
        "contraction": "if(now > 0 AND now < before, before - now, 0)",
        "leaving": "if(after = 0, now, 0)",
        "closing": "now",
    }
    agg_exprs = (
        expr(f"sum({cents_sql}) AS {name}") for name, cents_sql in movements.items()
    )
    monthly_totals = with_adjacent.groupBy("month_start").agg(*agg_exprs)

    # The data is now one row per month, so an unpartitioned window is safe.
    by_month = Window.orderBy("month_start")
    bridge = _fill_missing_months(monthly_totals).withColumns(
        {
            "opening": lag("closing", default=0).over(by_month),
            "churned": lag("leaving", default=0).over(by_month),
        }
    )
    output_cols = (
        "opening",
        "new",
        "reactivated",
        "expansion",
        "contraction",
        "churned",
        "closing",
    )
    return bridge.select(
        "month_start",
        *(from_cents(name).alias(f"{name}_mrr") for name in output_cols),
        expr(
            "try_divide(double(opening - contraction - churned), double(opening)) AS gross_retention"
        ),
    )


def _aggregate_user_months(revenue: DataFrame) -> DataFrame:
    return (
        revenue.dropna(subset=["user_id", "month_start"])
        .groupBy("user_id", period_start("month_start", "month").alias("month_start"))
        .agg(
            count("*").alias("charge_rows"),
            F.sum(to_cents("coalesce(net_amount, 0D)")).alias("cents"),
        )
    )


def _fill_missing_months(monthly_totals: DataFrame) -> DataFrame:
    """Add a zero-filled row for each missing month between the first and the last."""
    months_covered = "coalesce(int(months_between(lead(month_start) OVER (ORDER BY month_start), month_start)), 1)"
    value_exprs = (
        f"if(later = 0, {name}, 0) AS {name}"
        for name in monthly_totals.columns
        if name != "month_start"
    )
    return (
        monthly_totals.selectExpr("*", f"{months_covered} AS covered")
        .selectExpr("*", "explode(sequence(0, covered - 1)) AS later")
        .selectExpr("add_months(month_start, later) AS month_start", *value_exprs)
    )
