"""End-to-end model pipelines that run on a folder of input tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyseal.learning.anomalies import daily_active_users_by_segment, flag_anomalies
from tallyseal.learning.churn import fit_churn_model, build_churn_features, score_payers
from tallyseal.learning.segments import assign_segments, usage_profiles
from tallyseal.settings import DEFAULT_PERIOD, ReportingPeriod
from tallyseal.sources.scratch import new_scratch_path, stored
from tallyseal.sources.tables import TableFolder
from tallyseal.warehouse.dimensions import get_latest_users


def churn_scores(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Predict the probability that each payer in the period's second-to-last month is not billed in the last."""
    inputs = TableFolder(spark, data_dir)
    model_dir = new_scratch_path(spark, "churn-model")
    month = (period.last_day.replace(day=1) - timedelta(days=1)).replace(day=1)
    history = stored(
        build_churn_features(
            inputs["subscriptions"],
            inputs["usage_events"],
            month,
            usage_since=period.first_day,
        )
    )
    fit_churn_model(history, model_dir)
    return score_payers(history.filter(col("month_start") == month), model_dir).drop(
        "month_start"
    )


def dau_anomalies(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Flag DAU anomalies per country in the period's last month, against a baseline fitted on the earlier months."""
    inputs = TableFolder(spark, data_dir)
    daily = daily_active_users_by_segment(
        inputs["usage_events"], get_latest_users(inputs["users"]), "country", period
    )
    flagged = flag_anomalies(
        daily, "country", "dau", judged_from=period.last_day.replace(day=1)
    )
    return flagged.withColumns(
        {name: F.round(name, 4) for name in ("expected", "sigma")}
    )


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's usage profile and assign it to one of four segments."""
    return assign_segments(usage_profiles(TableFolder(spark, data_dir)["usage_events"]))
