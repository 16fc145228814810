"""Validate approximate results and model outputs against error bounds and held-out outcomes."""

from datetime import date

import numpy as np
import pytest

from tallyseal.analytics.estimates import daily_user_sketches, estimate_active_users
from tallyseal.analytics.queries import approx_active_users, approx_storage_quantiles
from tallyseal.learning.anomalies import flag_anomalies
from tallyseal.learning.churn import build_churn_features
from tallyseal.learning.queries import churn_scores, usage_segments
from tallyseal.learning.segments import assign_segments
from tallyseal.sources.tables import TableFolder
from tests.support import collect_sorted_rows, run_sql, table

EXACT_USERS_SQL = """
    WITH days AS (
        SELECT DISTINCT user_id, event_ts::DATE AS day FROM usage_events WHERE user_id IS NOT NULL AND day IS NOT NULL
    )
    SELECT kind, date_trunc(kind, day)::DATE, count(DISTINCT user_id)
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS kind FROM days) GROUP BY ALL
    UNION ALL
    SELECT 'trailing_28d', last, count(DISTINCT user_id)
    FROM (SELECT DISTINCT day AS last FROM days) JOIN days ON day BETWEEN last - 27 AND last GROUP BY ALL"""

MARCH_OUTCOMES_SQL = """
    SELECT user_id, NOT bool_or(date_trunc('month', period_month) = DATE '2026-03-01')
    FROM subscriptions WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING bool_or(date_trunc('month', period_month) = DATE '2026-02-01')"""

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir"]
)


@parametrize_datasets
def test_estimated_users_are_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {
        (kind, day): users for kind, day, users in run_sql(data_dir, EXACT_USERS_SQL)[1]
    }
    estimates = {
        (kind, day): users
        for kind, day, users in approx_active_users(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=3)


def test_sketch_stays_small_and_accurate_for_millions_of_users(spark):
    sketches_df = daily_user_sketches(
        spark.range(3_000_000).selectExpr(
            "id AS user_id", "DATE '2026-01-01' AS event_ts"
        )
    )
    assert len(sketches_df.first().sketch) < 40_000
    estimates = [
        row.users_estimate for row in estimate_active_users(sketches_df).collect()
    ]
    assert estimates == pytest.approx([3e6] * 4, rel=0.05)


def test_churn_scores_meet_auc_and_calibration_thresholds_on_holdout_month(
    spark, sample_dir
):
    labels = dict(run_sql(sample_dir, MARCH_OUTCOMES_SQL)[1])
    scores = dict(churn_scores(spark, sample_dir).collect())
    assert scores.keys() == labels.keys()

    churned, retained = (
        np.array([scores[user] for user in labels if labels[user] == outcome])
        for outcome in (True, False)
    )
    auc = (np.sign(churned[:, None] - retained).mean() + 1) / 2
    assert auc >= 0.65
    assert np.mean(list(scores.values())) == pytest.approx(
        len(churned) / len(labels), abs=0.05
    )


@pytest.mark.parametrize("tables", ["odd_dir", "clean_dir", "empty_dir"])
def test_all_paying_users_are_scored_with_little_or_no_training_data(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    scores = dict(churn_scores(spark, data_dir).collect())
    assert scores.keys() == dict(run_sql(data_dir, MARCH_OUTCOMES_SQL)[1]).keys()
    assert all(0 <= score <= 1 for score in scores.values())


def test_churn_features_do_not_leak_future_data(spark, sample_dir):
    inputs = TableFolder(spark, sample_dir)
    billing_df = inputs["subscriptions"]
    usage_df = inputs["usage_events"]
    history_dfs = billing_df.where("period_month < '2026-03-01'"), usage_df.where(
        "event_ts < '2026-03-01'"
    )
    dates = date(2026, 2, 1), date(2026, 1, 1)
    assert collect_sorted_rows(
        build_churn_features(billing_df, usage_df, *dates)
    ) == collect_sorted_rows(build_churn_features(*history_dfs, *dates))


def test_closed_form_fit_matches_least_squares_and_flags_outage(spark):
    days = np.arange(70)
    values = (
        100
        + days
        + 30 * (days % 7 > 4)
        + np.random.default_rng(5).integers(-2, 3, len(days))
    )
    values[65] = 0
    series_df = table(
        spark, "n int, value int", *zip(days.tolist(), values.tolist(), strict=True)
    )
    daily_df = series_df.selectExpr(
        "'NZ' AS country", "date_add(DATE '2026-01-01', n) AS date_day", "value"
    )
    scored_pdf = (
        flag_anomalies(daily_df, "country", "value", date(2026, 3, 1))
        .orderBy("date_day")
        .toPandas()
    )

    design_matrix = np.column_stack([np.eye(7)[days % 7], days])
    predictions = design_matrix @ np.linalg.lstsq(design_matrix[:59], values[:59])[0]
    assert list(scored_pdf.expected) == pytest.approx(predictions[59:])
    assert scored_pdf.sigma[0] == pytest.approx(
        np.sqrt(np.mean((values - predictions)[:59] ** 2))
    )
    assert list(days[59:][scored_pdf.is_anomaly]) == [65]


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    users_pdf = usage_segments(spark, sample_dir).toPandas()
    features = np.column_stack(
        [
            np.log(users_pdf.active_days),
            users_pdf.weekend_share,
            np.log1p(users_pdf.peak_bytes),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[users_pdf.index, users_pdf.segment].sum()
        <= 0.6 * (features**2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_handles_fewer_distinct_profiles_than_segments(spark):
    schema = "user_id int, active_days int, weekend_share double, peak_bytes int"
    profiles_df = table(spark, schema, (1, 1, 0.0, 5), (2, 1, 0.0, 5), (3, 9, 0.0, 5))
    assert collect_sorted_rows(assign_segments(profiles_df), "user_id", "segment") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]
