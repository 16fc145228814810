"""Predefined queries for governed metrics over a directory of input tables."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallyseal.functions.periods import GRAINS
from tallyseal.metrics.changes import preview_override, find_restatements
from tallyseal.metrics.evaluate import (
    select_entity_keys,
    metric_series,
    metric_totals,
    query_metrics,
)
from tallyseal.metrics.saas import SAAS_CATALOG
from tallyseal.metrics.views import SAAS_VIEWS, MetricView
from tallyseal.operators.combine import union_by_name
from tallyseal.settings import DAILY_RUN_HOUR, DEFAULT_PERIOD
from tallyseal.warehouse.models import (
    Models,
    create_models_without_refunds,
    create_models,
)

_START_OF_LAST_MONTH = DEFAULT_PERIOD.last_day.replace(day=1)


def metric_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-ordered series for every metric at its declared grain, plus DAU and storage at all grains."""
    requests = [(metric.name, metric.grain) for metric in SAAS_CATALOG.metrics]
    requests += [
        (name, grain) for name in ("dau", "storage_gb_active") for grain in GRAINS
    ]
    return query_metrics(
        create_models(spark, data_dir), SAAS_CATALOG, requests
    ).orderBy("metric", "grain", "metric_time")


def metric_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per day."""
    return metric_series(create_models(spark, data_dir), SAAS_CATALOG, "dau")


def metric_wau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per week starting Monday. This is not a rolling window or a sum of daily counts."""
    return metric_series(create_models(spark, data_dir), SAAS_CATALOG, "wau")


def metric_mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per calendar month."""
    return metric_series(create_models(spark, data_dir), SAAS_CATALOG, "mau")


def metric_storage_gb_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per-user peak storage for each day, in gigabytes."""
    return metric_series(
        create_models(spark, data_dir), SAAS_CATALOG, "storage_gb_active", "day"
    )


def metric_paying_users_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct billed users per month, regardless of plan, amount or refunds."""
    return metric_series(
        create_models_without_refunds(spark, data_dir),
        SAAS_CATALOG,
        "paying_users_monthly",
    )


def metric_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ratio of paying to active users. It can exceed 1 because paying users may be inactive."""
    return metric_series(
        create_models_without_refunds(spark, data_dir), SAAS_CATALOG, "paid_conversion"
    )


def metric_net_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly charges net of refunds, exact to the cent."""
    return metric_series(create_models(spark, data_dir), SAAS_CATALOG, "net_mrr")


def metric_net_revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each month's net revenue to the previous calendar month's."""
    return metric_series(
        create_models(spark, data_dir), SAAS_CATALOG, "net_revenue_mom"
    )


def governed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each governed metric over its periods to get the total used for certification."""
    return metric_totals(create_models(spark, data_dir), SAAS_CATALOG)


def entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary key and user key of every row in both fact tables."""
    return select_entity_keys(
        create_models_without_refunds(spark, data_dir), SAAS_CATALOG
    )


def metric_measure_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the revenue metrics with their measure overridden to sum charges before refunds."""
    return preview_override(
        create_models(spark, data_dir), SAAS_CATALOG, "net_revenue", expr="mrr_amount"
    )


def metric_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both metric views in long format, with one row per view, measure and date."""
    facts = create_models(spark, data_dir)

    def unpivot_view(view: MetricView) -> DataFrame:
        (dimension,) = view.dimensions
        unpivoted_df = view.query(facts).unpivot(
            dimension, list(view.measures), "measure_name", "measure_value"
        )
        return unpivoted_df.selectExpr(
            f"'{view.name}' AS view_name",
            "measure_name",
            f"{dimension} AS dimension_value",
            "measure_value",
        )

    return union_by_name(unpivot_view(view) for view in SAAS_VIEWS)


def metric_restatement(
    spark: SparkSession, data_dir: str, earlier_run: date = _START_OF_LAST_MONTH
) -> DataFrame:
    """Flag closed periods whose values have changed since the daily run on ``earlier_run``."""
    current = create_models(spark, data_dir)
    as_of_filter = f"loaded_at <= TIMESTAMP_NTZ '{datetime.combine(earlier_run, time(DAILY_RUN_HOUR))}'"
    as_of_inputs = {
        source: current[source].filter(as_of_filter)
        for source in ("usage_events", "subscriptions", "refunds")
    }
    requests = [(name, "day") for name in ("dau", "storage_gb_active")]
    requests += [(name, "month") for name in ("mau", "paying_users_monthly", "net_mrr")]
    return find_restatements(
        Models(spark, as_of_inputs, current.period),
        current,
        SAAS_CATALOG,
        requests,
        earlier_run,
    )
