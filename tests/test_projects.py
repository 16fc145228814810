"""Test custom models and query checks defined entirely in project files."""

import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from tallyseal.metrics.definitions import DefinitionError
from tallyseal.metrics.project import MetricProject
from tallyseal.operators.sql_query import SqlQuery
from tallyseal.plans.build import build, check_warehouse
from tallyseal.plans.daily import DailyRun
from tallyseal.plans.queries import certify_own_metrics, check_own_queries
from tallyseal.quality.query_checks import QueryCheck
from tallyseal.settings import DEFAULT_PERIOD
from tallyseal.sources.tables import TableFolder
from tallyseal.warehouse.models import Models
from tallyseal.warehouse.own_models import CustomModel
from tests.clean_tables import CLEAN_TABLES
from tests.support import collect_sorted_rows, table, write_tables

EXAMPLES = Path(__file__).parents[1] / "examples"
PERIOD_ARGS = "--first-day 2026-01-01 --last-day 2026-03-31 --as-of 2026-03-31"
LOADED_AT = datetime(2026, 4, 1)


def write_tables_with_extra_rows(output_dir, **extra_rows):
    """Write the clean tables with extra rows appended."""
    return write_tables(
        output_dir,
        {
            name: [*rows, *extra_rows.get(name, ())]
            for name, rows in CLEAN_TABLES.items()
        },
    )


def append(path, text):
    with open(path, "a") as file:
        file.write(text)


@pytest.fixture(scope="module")
def signup_run(spark, tmp_path_factory):
    """Return a completed run of the example project plus a fourth fact table with a metric and a higher lag limit."""
    base_dir = tmp_path_factory.mktemp("own-models")
    project_dir = shutil.copytree(EXAMPLES / "own_models", base_dir / "project")
    model_toml = 'name = "fct_credits"\nmaterialized = "table"\ndated_by = "period_month"\nmax_lag_days = 58\n'
    append(project_dir / "models.toml", f"[[model]]\n{model_toml}")
    append(
        project_dir / "models/fct_credits.sql",
        "SELECT * FROM stg_refunds; -- every refund\n",
    )
    metrics_toml = 'table = "fct_credits"\ntime = "period_month"\ngrain = "month"\n'
    metrics_toml += 'measures = [{ name = "credited", agg = "sum_money", expr = "refund_amount" }]\n'
    append(
        project_dir / "metrics.toml",
        f'[[model]]\n{metrics_toml}[[metric]]\nname = "credits"\ntype = "simple"\n',
    )
    append(project_dir / "metrics.toml", 'measure = "credited"\n')
    append(
        project_dir / "golden/credits.sql",
        "SELECT period_month, sum(refund_amount) FROM refunds GROUP BY ALL",
    )
    append(project_dir / "registry.csv", "credits,billing,month,revenue,metrics.toml\n")

    inputs = TableFolder(
        spark,
        write_tables_with_extra_rows(
            base_dir / "inputs", users=[(4, date(2026, 3, 29), "NZ", "ads", LOADED_AT)]
        ),
    )
    run = DailyRun.of_project(
        spark,
        inputs,
        MetricProject.load(project_dir),
        f"{base_dir}/run",
        DEFAULT_PERIOD,
    )
    assert [tuple(result[1:]) for result in run.run()] == [
        ("success", item_count, 0) for item_count in (24, 1, 4, 4)
    ]
    return run


@pytest.fixture(scope="module")
def warehouse_dir(spark, clean_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("checked"))
    build(spark, TableFolder(spark, clean_dir), output_dir, DEFAULT_PERIOD)
    return output_dir


@pytest.mark.parametrize(
    ("queries", "complaint"),
    [
        ({"dim_user": "SELECT 1"}, "already is a table"),
        (
            {
                "first": "SELECT * FROM users WHERE user_id IN (FROM second)",
                "second": "SELECT 1",
            },
            "reads second",
        ),
        ({"again": "SELECT * FROM again"}, "reads again"),
        ({"late": "SELECT * FROM cert_freshness"}, "reads cert_freshness"),
        ({"../outside": "SELECT 1"}, "must be named"),
        ({"misspelt": "SELECT user_idd FROM dim_user"}, "user_idd"),
        ({"command": "DROP TABLE dim_user"}, "PARSE_SYNTAX_ERROR"),
    ],
)
def test_invalid_custom_model_raises_definition_error(
    spark, clean_dir, queries, complaint
):
    with pytest.raises(DefinitionError, match=complaint):
        custom_models = [
            CustomModel(name, SqlQuery(sql)) for name, sql in queries.items()
        ]
        Models(spark, TableFolder(spark, clean_dir), DEFAULT_PERIOD, own=custom_models)[
            custom_models[0].name
        ]


def test_sql_query_reads_supplied_tables_and_preserves_temp_views(spark):
    spark.range(99).createOrReplaceTempView("numbers")
    query = SqlQuery("""-- Nothing is read FROM absent.
        WITH small AS (SELECT n AS absent FROM `Numbers` WHERE string(n) RLIKE '^[0-9]{2}$')
        SELECT absent, '{numbers}; FROM absent' AS text FROM small;""")
    result_df = query.over(
        spark, {"numbers": table(spark, "n int", [1], [22]), "absent": None}
    )
    assert collect_sorted_rows(result_df) == [(22, "{numbers}; FROM absent")]
    assert spark.table("numbers").count() == 99 and spark.catalog.dropTempView(
        "numbers"
    )


def test_query_checks_store_violations_of_any_schema_and_fail_independently(
    spark, clean_dir, warehouse_dir
):
    def run_sql_checks(**queries):
        checks = [QueryCheck(name, SqlQuery(sql)) for name, sql in queries.items()]
        return check_warehouse(
            spark, TableFolder(spark, clean_dir), warehouse_dir, checks
        )

    report_df = run_sql_checks(
        alerts="SELECT a.user_id, b.user_id, NULL, make_interval(1) FROM users a JOIN dim_user b USING (user_id)",
        counted="SELECT count(*), max(array(plan_id)) AS `a.b` FROM int_subscription_months",
        divided="SELECT 1 / (mrr_amount - 24) FROM stg_subscriptions",
        misspelt="SELECT * FROM nowhere",
        satisfied="SELECT * FROM refunds ANTI JOIN fct_subscription_revenue USING (subscription_id)",
    )
    assert collect_sorted_rows(
        report_df, "check_name", "table_name", "failures", "status"
    ) == [
        ("alerts", "dim_user,users", 3, "FAIL"),
        ("counted", "int_subscription_months", 1, "FAIL"),
        ("divided", None, None, "ERROR"),
        ("misspelt", None, None, "ERROR"),
        ("satisfied", "fct_subscription_revenue,refunds", 0, "PASS"),
    ]
    violations = TableFolder(spark, f"{warehouse_dir}/violations")
    assert collect_sorted_rows(violations.undeclared("alerts")) == [
        (user_id, user_id, None, "1 years") for user_id in (1, 2, 3)
    ]
    assert collect_sorted_rows(violations["counted"]) == [(6, ["pro"])]
    assert "DIVIDE_BY_ZERO" in violations["divided"].first().error

    assert collect_sorted_rows(
        run_sql_checks(counted="SELECT * FROM dim_plan WHERE list_mrr < 0"), "status"
    ) == [("PASS",)]
    assert violations["counted"].isEmpty()


def test_failing_cross_table_check_stops_daily_run(tallyseal, clean_dir, tmp_path):
    signup = (4, date(2026, 2, 1), "NZ", "ads", LOADED_AT)
    early_event = (1, 4, datetime(2026, 1, 29), "view", 1, LOADED_AT)
    input_dir = write_tables_with_extra_rows(
        tmp_path / "inputs", users=[signup], usage_events=[early_event]
    )
    project_args = f"--project {EXAMPLES}/own_checks --inputs {input_dir}"
    daily_command = f"daily {project_args} --registry {clean_dir}/metric_registry.parquet --output {tmp_path}/run {PERIOD_ARGS}"
    exit_code, stdout, stderr = tallyseal(daily_command)
    assert (
        exit_code == 1
        and "test: failed (33 items, 1 failed)" in stdout
        and "certify: skipped" in stdout
    )
    assert stderr == "use_after_signup failed on 1 rows\n"
    assert not (tmp_path / "run" / "evidence").exists()

    check_command = f"test {project_args} --warehouse {tmp_path}/run/warehouse --only"
    assert [
        tallyseal(f"{check_command} {name}")[0]
        for name in ("billed_once", "use_after_signup", "other")
    ] == [0, 1, 2]


def test_example_checks_match_hand_computed_results(spark, tmp_path):
    input_dir = write_tables_with_extra_rows(
        tmp_path,
        subscriptions=[
            (40, 1, "pro", date(2026, 3, 15), 0.1, LOADED_AT),
            (40, 1, "pro", date(2026, 3, 15), None, LOADED_AT),
        ],
        refunds=[(3, 40, date(2026, 3, 15), 0.3, LOADED_AT)],
    )
    late_period = replace(DEFAULT_PERIOD, as_of=date(2026, 4, 4))
    assert collect_sorted_rows(check_own_queries(spark, input_dir, late_period)) == [
        ("billed_once", 1, "2026-03-01", 1, "FAIL", 1),
        ("refunds_within_charge", 40, "2026-03-15", 0.2, "FAIL", 1),
        ("usage_fresh", None, "2026-03-30", 3, "FAIL", 1),
        ("use_after_signup", None, None, None, "PASS", 0),
    ]


def test_example_metrics_match_hand_computed_results(spark, tmp_path):
    input_dir = write_tables_with_extra_rows(
        tmp_path,
        subscriptions=[(1, 1, "plus", date(2025, 2, 1), 12.0, LOADED_AT)],
        refunds=[(3, 99, date(2026, 3, 1), 12.0, LOADED_AT)],
    )
    # Charges total 48 per month in 2026. The March refund has no matching charge, so only the golden query counts it.
    total_exprs = "round(semantic_value, 6)", "round(reference_value, 6)"
    assert collect_sorted_rows(
        certify_own_metrics(spark, input_dir),
        "metric",
        "lag_days",
        *total_exprs,
        "certified",
    ) == [
        ("gross_mrr", 30, 12 + 3 * 48, 12 + 3 * 48, True),
        ("gross_yoy", 30, 48 / 12, 48 / 12, True),
        ("heavy_users", 1, 3 * 3, 3 * 3, True),
        ("refund_rate", 30, round(30.5 / 48, 6), round(42.5 / 48, 6), False),
        ("refunded_mrr", 30, 6.5 + 24, 6.5 + 24 + 12, False),
    ]
