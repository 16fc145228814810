"""Churn prediction: the probability that a user billed in one month is not billed in the next."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag, lead, row_number

from tallyseal.functions.exact import sum_money
from tallyseal.functions.periods import period_start
from tallyseal.sources.tables import create_literal_df

# Payer features as of month end. For months before usage tracking began, the usage features are 0 and the
# ``usage_known`` indicator is false, so those months can still be used to train on the billing features.
_FEATURES = {
    "billed_nothing": "amount <= 0",
    "log_amount": "log1p(greatest(amount, 0))",
    "downgraded": "(amount < previous_amount) IS TRUE",
    "log_tenure": "ln(months_billed)",
    "usage_known": "usage_known",
    "log_active_days": "if(usage_known, log1p(30 * coalesce(active_days, 0) / day(last_day(month_start))), 0)",
    "idle_share": "if(usage_known, 1 - coalesce(day(last_active), 0) / day(last_day(month_start)), 0)",
}
_REGULARIZATION = 1e-3


def build_churn_features(
    subscriptions: DataFrame, events: DataFrame, through_month: date, usage_since: date
) -> DataFrame:
    """Build one row per ``user_id`` and billed ``month_start``, with ``features`` and the ``churned`` label.

    Data after ``through_month`` is excluded to prevent data leakage, so that month's label is null.
    """
    cutoff = f"add_months(DATE '{through_month.replace(day=1)}', 1)"
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    billing = (
        subscriptions.filter(f"user_id IS NOT NULL AND period_month < {cutoff}")
        .groupBy("user_id", period_start("period_month", "month").alias("month_start"))
        .agg(sum_money("coalesce(mrr_amount, 0D)").alias("amount"))
        .withColumns(
            {
                "previous_amount": lag("amount").over(user_window),
                "months_billed": row_number().over(user_window),
                "next_billed": lead("month_start").over(user_window),
            }
        )
    )
    usage = (
        events.filter(
            f"user_id IS NOT NULL AND event_ts < CAST({cutoff} AS TIMESTAMP_NTZ)"
        )
        .groupBy("user_id", period_start("event_ts", "month").alias("month_start"))
        .agg(
            expr("bit_count(bit_or(shiftleft(1L, day(event_ts)))) AS active_days"),
            expr("max(event_ts) AS last_active"),
        )
    )
    next_month = "add_months(month_start, 1)"
    return (
        billing.join(usage, ["user_id", "month_start"], "left")
        .withColumn("usage_known", col("month_start") >= usage_since)
        .selectExpr(
            "user_id",
            "month_start",
            f"array({', '.join(f'double({feature})' for feature in _FEATURES.values())}) AS features",
            f"if({next_month} < {cutoff}, NOT next_billed <=> {next_month}, NULL) AS churned",
        )
    )


def fit_churn_model(
    history: DataFrame,
    model_dir: str,
    skip_billing_gaps: bool = True,
    prior_examples: int = 1,
) -> None:
    """Fit a logistic regression on the labelled rows from :func:`build_churn_features` and save it to a new folder.

    With ``skip_billing_gaps``, months in which every payer churned are treated as billing gaps and excluded.
    Adding ``prior_examples`` all-zero examples per class, as in Laplace smoothing, keeps the fit defined for any input.
    """
    labelled = history.filter("churned IS NOT NULL")
    if skip_billing_gaps:
        # Safe to broadcast: there is only one row per month.
        labelled = labelled.join(
            broadcast(labelled.filter("NOT churned").select("month_start").distinct()),
            "month_start",
        )
    observed = labelled.select("features", "churned")
    prior_rows = [
        ([0] * len(_FEATURES), churned) for churned in (False, True)
    ] * prior_examples
    examples = observed.union(
        create_literal_df(
            history.sparkSession, prior_rows, "features array<double>, churned boolean"
        )
    )

    training = examples.select(
        array_to_vector(col("features")).alias("features"),
        expr("double(churned) AS label"),
    )
    LogisticRegression(regParam=_REGULARIZATION).fit(training).save(model_dir)


def score_payers(payers: DataFrame, model_dir: str) -> DataFrame:
    """Predict ``churn_probability`` with a saved model for any month's rows from :func:`build_churn_features`."""
    model = LogisticRegressionModel.load(model_dir)
    scored = model.transform(
        payers.withColumn("features", array_to_vector(col("features")))
    )
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return scored.select(
        "user_id", "month_start", probability.alias("churn_probability")
    )
