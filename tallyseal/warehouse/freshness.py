"""Freshness of each fact table relative to the as-of date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from tallyseal.operators.combine import union_by_name
from tallyseal.settings import DEFAULT_LIMITS
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT
from tallyseal.sources.tables import TableProvider

FACT_DATE_COLUMNS = {USAGE_FACT: "date_day", REVENUE_FACT: "month_start"}


def compute_fact_freshness(
    facts: TableProvider,
    as_of: date,
    max_lag_days: int = DEFAULT_LIMITS.daily_lag_days,
    date_cols: Mapping[str, str] = FACT_DATE_COLUMNS,
) -> DataFrame:
    """Return the latest date, row count, lag and freshness status of each fact in ``date_cols``.

    A fact is fresh if its lag is at most ``max_lag_days``. A date after ``as_of`` gives a negative lag and counts as
    fresh. A fact with no dates has a null lag and status.
    """
    stats = union_by_name(
        facts[fact].selectExpr(
            f"'{fact}' AS source_name",
            f"date(max({date_col})) AS max_event_date",
            "count(*) AS row_count",
        )
        for fact, date_col in date_cols.items()
    )
    with_lag = stats.selectExpr(
        "*", f"CAST(datediff(DATE '{as_of}', max_event_date) AS BIGINT) AS lag_days"
    )
    return with_lag.selectExpr("*", f"lag_days <= {max_lag_days} AS is_fresh")
