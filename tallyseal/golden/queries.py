"""Predefined queries that compute golden values from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyseal.golden.series import conversion_by_month, golden_series, series_totals
from tallyseal.settings import DEFAULT_PERIOD, ReportingPeriod
from tallyseal.warehouse.models import (
    Models,
    create_models_without_refunds,
    create_models,
)
from tallyseal.warehouse.staging import filter_events_by_date


def golden_values(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute all eight metrics per period, independently of the governed definitions."""
    return golden_series(create_models(spark, data_dir, period))


def golden_totals(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Sum each golden series across periods, for reconciliation with the governed totals."""
    return series_totals(golden_values(spark, data_dir, period))


def golden_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users, including days outside the reporting period."""
    return golden_series(create_models(spark, data_dir), ["dau"])


def golden_wau(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count weekly active users, using only days in the reporting period. Weeks start on Monday."""
    return golden_series(_models_for_period(spark, data_dir, period), ["wau"])


def golden_mau(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count monthly active users, using only days in the reporting period."""
    return golden_series(_models_for_period(spark, data_dir, period), ["mau"])


def golden_storage_gb_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the storage used by each day's active users, in gigabytes."""
    return golden_series(create_models(spark, data_dir), ["storage_gb_active"])


def golden_net_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue net of refunds per billing date."""
    return golden_series(create_models(spark, data_dir), ["net_mrr"])


def golden_paying_users_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billed users per billing date."""
    return golden_series(
        create_models_without_refunds(spark, data_dir), ["paying_users_monthly"]
    )


def golden_net_revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month net revenue ratio, omitting dates with no billing exactly one month earlier."""
    return golden_series(create_models(spark, data_dir), ["net_revenue_mom"])


def golden_paid_conversion(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the ratio of paying to active users for each month in the reporting period, including empty months."""
    return conversion_by_month(_models_for_period(spark, data_dir, period))


def _models_for_period(
    spark: SparkSession, data_dir: str, period: ReportingPeriod
) -> Models:
    """Create models for series bounded by the reporting period, so events outside it are not scanned."""
    models = create_models_without_refunds(spark, data_dir, period)
    models["usage_events"] = filter_events_by_date(
        models["usage_events"], period.first_day, period.last_day
    )
    return models
