"""Split historical data into incremental loads by ingestion time, for backfills."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame

from tallyseal.settings import ReportingPeriod


def split_into_monthly_loads(df: DataFrame, period: ReportingPeriod) -> list[DataFrame]:
    """Split a DataFrame by ``loaded_at`` into one load per month of the reporting period.

    The first load includes all earlier rows and the last all later rows, so together they cover the whole table.
    """
    days = (
        period.first_day + timedelta(days=offset)
        for offset in range(1, period.day_count)
    )
    cutoff_filters = [
        "false",
        *(f"loaded_at < TIMESTAMP_NTZ '{day}'" for day in days if day.day == 1),
        "true",
    ]
    return [
        df.filter(f"{current} AND NOT {previous}")
        for previous, current in pairwise(cutoff_filters)
    ]
