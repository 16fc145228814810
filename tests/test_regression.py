"""Test the regression framework that compares model output with expected rows."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest

from tallyseal.metrics.definitions import DefinitionError
from tallyseal.operators.sql_query import SqlQuery
from tallyseal.quality.regression import ModelTest, diff_rows, run_model_tests
from tallyseal.sources.schemas import USAGE_FACT
from tallyseal.warehouse.models import create_models
from tests.support import (
    NO_SKEW_MITIGATION_CONF,
    collect_sorted_rows,
    session_settings,
    collect_shuffle_stats,
    table,
)

EXAMPLES = Path(__file__).parents[1] / "examples"


def test_diff_rows_matches_multiset_comparison(spark):
    rng = Random(1)
    expected, actual = (
        [tuple(rng.choices([None, 1, 2], k=2)) for _ in range(20)] for _ in range(2)
    )
    diff_df = diff_rows(
        table(spark, "a int, b int", *expected),
        table(spark, "a int, b int, other int", *actual),
    )
    expected_counts = Counter(expected)
    actual_counts = Counter(actual)
    assert set(collect_sorted_rows(diff_df)) == {
        (*row, expected_counts[row], actual_counts[row])
        for row in expected_counts | actual_counts
        if expected_counts[row] != actual_counts[row]
    }


def test_diff_rows_rounds_only_money_columns_to_cents(spark):
    expected_df = table(spark, "x double", [0.3], [0.0], [1.0])
    actual_df = table(spark, "x double", [0.1 + 0.2], [-1e-9], [1.01])
    assert collect_sorted_rows(diff_rows(expected_df, actual_df, money=["x"])) == [
        (1.0, 1, 0),
        (1.01, 0, 1),
    ]
    assert diff_rows(expected_df, actual_df).count() == 6


def test_diff_rows_aggregates_duplicates_before_shuffle(spark):
    duplicates_df = spark.range(100_000, numPartitions=4).selectExpr("id % 1 AS x")
    with session_settings(spark, NO_SKEW_MITIGATION_CONF):
        assert [
            row_count
            for _, row_count in collect_shuffle_stats(
                diff_rows(duplicates_df, duplicates_df)
            )
        ] == [8]


def test_example_model_tests_pass_and_catch_both_regressions(
    spark, tallyseal, tmp_path
):
    rules_path = EXAMPLES / "model_tests" / "rules.toml"
    assert tallyseal(f"test-models {rules_path} --output {tmp_path}")[:2] == (
        0,
        "2 of 2 tests passed\n",
    )

    changes = {
        "fct_usage_daily": "usage_without_sync",
        "fct_subscription_revenue": "refunds_of_any_month",
    }
    tests_toml = rules_path.read_text()
    for model, change in changes.items():
        tests_toml = tests_toml.replace(
            f'"{model}"',
            f'"{model}"\nchanged = "{rules_path.parent}/changed/{change}.sql"',
        )
    (tmp_path / "tests.toml").write_text(tests_toml)
    exit_code, stdout, stderr = tallyseal(
        f"test-models {tmp_path}/tests.toml --output {tmp_path}"
    )

    test_names = [
        "storage_is_the_greatest_figure_of_the_day",
        "only_refunds_of_the_same_month_are_netted",
    ]
    assert (
        exit_code == 1
        and "|940 " in stdout
        and [line.split()[0] for line in stderr.splitlines()] == test_names
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/{test_names[1]}/expected.parquet")
    ) == [(31, 59.7), (32, 12)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/{test_names[1]}/differences.parquet")
    ) == [(32, 0, 0, 1), (32, 12, 1, 0)]


def test_custom_model_tests_support_csv_and_parquet_files(spark, tallyseal, tmp_path):
    (tmp_path / "users.csv").write_text(
        "signup_date,user_id\n2026-01-01,1\n,2\n2026-01-02,\n"
    )
    table(
        spark, "user_id int, active_days int", (1, 5), (2, 0), (None, 0)
    ).write.parquet(f"{tmp_path}/wanted")
    (tmp_path / "tests.toml").write_text("""
        [[test]]
        name = "idle_users_have_no_days"
        model = "fct_signups"
        given = { users = "users.csv", int_user_activity = [{ user_id = 1, active_days = 5 }] }
        expect = "wanted"

        [[test]]
        name = "nobody_signed_up"
        model = "fct_signups"
        expect = []
        """)
    command = f"test-models {tmp_path}/tests.toml --project {EXAMPLES}/own_models --output {tmp_path}/out"
    assert tallyseal(command)[:2] == (0, "2 of 2 tests passed\n")


def test_model_tests_do_not_modify_existing_models_or_views(spark, clean_dir, tmp_path):
    models = create_models(spark, clean_dir)
    original_views = spark.catalog.listTables()
    model_test = ModelTest(
        "one_user",
        USAGE_FACT,
        changed=SqlQuery(f"SELECT * FROM {USAGE_FACT} WHERE user_id = 8"),
        given={"usage_events": [{"user_id": 7}, {"user_id": 8}]},
        unchanged=["user_id"],
    )
    assert collect_sorted_rows(
        run_model_tests(models, [model_test], str(tmp_path))["one_user"]
    ) == [(7, 1, 0)]
    assert (
        models[USAGE_FACT].count() == 12
        and spark.catalog.listTables() == original_views
    )


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ({}, "either rows to expect"),
        ({"model": "nowhere", "expect": []}, "no table or model nowhere"),
        (
            {"given": {"users": [{"user_idd": 1}]}, "expect": []},
            "user_idd is not among",
        ),
        (
            {
                "changed": SqlQuery("SELECT user_id FROM users"),
                "unchanged": ["country"],
            },
            "country is not among",
        ),
    ],
)
def test_invalid_model_test_raises_definition_error(
    spark, clean_dir, tmp_path, fields, complaint
):
    with pytest.raises(DefinitionError, match=complaint):
        model_test = ModelTest(**{"name": "faulty", "model": "dim_user", **fields})
        run_model_tests(create_models(spark, clean_dir), [model_test], str(tmp_path))
