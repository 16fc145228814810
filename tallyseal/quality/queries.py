"""Built-in data quality reports over a folder of input tables."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyseal.operators.combine import union_by_name
from tallyseal.quality.checks import (
    RowCheck,
    find_orphan_values,
    find_duplicate_values,
    find_violating_rows,
)
from tallyseal.quality.monitors import (
    monitor_daily_volume,
    profile_late_arrivals,
    replay_freshness,
)
from tallyseal.quality.screening import screen_inputs
from tallyseal.quality.suite import RELATIONSHIPS, REQUIRED_VALUES, build_row_rules
from tallyseal.quality.tieout import tie_out_refunds
from tallyseal.settings import DEFAULT_PERIOD, ReportingPeriod
from tallyseal.sources.schemas import FEED_FIELDS, FEEDS, ID_COLUMN
from tallyseal.sources.scratch import new_scratch_path
from tallyseal.sources.tables import TableFolder, TableProvider
from tallyseal.warehouse.models import create_models_without_refunds


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one violation for each null in a required input column."""
    return _find_input_violations(
        TableFolder(spark, data_dir),
        ((c.column, c) for c in REQUIRED_VALUES),
        "column_name",
    )


def check_predicates(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return one violation per input row and failed rule, covering future dates, value ranges and month boundaries."""
    return _find_input_violations(
        TableFolder(spark, data_dir),
        ((c.name, c) for c in build_row_rules(period.as_of)),
        "rule_name",
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated ids. A single version indicates a redelivered row; multiple versions indicate a conflict."""
    inputs = TableFolder(spark, data_dir)
    return union_by_name(
        find_duplicate_values(inputs[feed], id_col, value_cols).selectExpr(
            f"'{feed}' AS table_name",
            f"{id_col} AS id_value",
            "row_count",
            "version_count",
        )
        for feed, (id_col, *value_cols) in FEED_FIELDS.items()
    )


def check_relationships(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the user, date and plan foreign keys that are missing from their dimension tables."""
    return find_orphan_values(
        create_models_without_refunds(spark, data_dir, period), RELATIONSHIPS
    )


def check_daily_volume(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Flag volume anomalies: days with under half or over twice the average usage row count of the prior seven days."""
    return monitor_daily_volume(TableFolder(spark, data_dir)["usage_events"], period)


def source_freshness(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the latest date, row count and lag of each fact table."""
    return create_models_without_refunds(spark, data_dir, period)["cert_freshness"]


def freshness_history(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Replay the freshness gate for every day of the reporting period."""
    inputs = TableFolder(spark, data_dir)
    return replay_freshness(inputs["usage_events"], inputs["subscriptions"], period)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each day's usage events missed the next day's run, and when the day was 99% complete."""
    return profile_late_arrivals(TableFolder(spark, data_dir)["usage_events"])


def refund_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which refunds netting applied, counted more than once or dropped."""
    inputs = TableFolder(spark, data_dir)
    return tie_out_refunds(inputs["subscriptions"], inputs["refunds"])


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Screen and write the four input feeds, and return the quarantined rows."""
    screened = screen_inputs(
        spark, TableFolder(spark, data_dir), new_scratch_path(spark, "screened"), period
    )
    return union_by_name(
        screened.quarantined(feed).selectExpr(
            f"'{feed}' AS table_name",
            f"{ID_COLUMN[feed]} AS row_id",
            "loaded_at",
            "reason",
        )
        for feed in FEEDS
    )


def _find_input_violations(
    inputs: TableProvider, named_checks: Iterable[tuple[str, RowCheck]], label_col: str
) -> DataFrame:
    conditions_by_feed = defaultdict(dict)
    for name, check in named_checks:
        conditions_by_feed[check.table][name] = check.violation
    return union_by_name(
        find_violating_rows(inputs[feed], conditions, label_col).selectExpr(
            f"'{feed}' AS table_name",
            label_col,
            f"{ID_COLUMN[feed]} AS row_id",
            "loaded_at",
        )
        for feed, conditions in conditions_by_feed.items()
    )
