import csv
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tallyseal.sources.schemas import FEED_FIELDS, USAGE_FACT
from tests.clean_tables import CLEAN_TABLES
from tests.support import write_tables

PERIOD_ARGS = "--first-day 2026-01-01 --last-day 2026-03-31 --as-of 2026-03-31"


def test_refund_bug_passes_quality_checks_but_is_detected_and_explained(
    tallyseal, clean_dir, tmp_path
):
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    evidence_arg = f"--evidence {tmp_path}/evidence"
    certify_cmd = f"certify {warehouse_arg} {evidence_arg} --registry {clean_dir}/metric_registry.parquet --as-of 2026-03-31"
    assert (
        tallyseal(f"build --inputs {clean_dir} {warehouse_arg} {PERIOD_ARGS}")[0] == 0
    )
    assert tallyseal(f"test --inputs {clean_dir} {warehouse_arg}")[0] == 0
    assert "41.5" in tallyseal(f"metric net_mrr {warehouse_arg}")[1]
    assert tallyseal(f"metric net_mrr {warehouse_arg} --grain day")[0] == 2
    assert tallyseal(f"explain net_mrr {warehouse_arg} {evidence_arg}")[0] == 1

    exit_code, _, stderr = tallyseal(f"{certify_cmd} --forget-refunds")
    assert exit_code == 1
    assert [line.split()[0] for line in stderr.splitlines()] == [
        "net_mrr",
        "net_revenue_mom",
    ]
    assert (
        "refunds_not_subtracted"
        in tallyseal(f"explain net_mrr {warehouse_arg} {evidence_arg}")[1]
    )
    assert tallyseal(f"explain churn {warehouse_arg} {evidence_arg}")[0] == 1

    freshness_errors = tallyseal(
        f"{certify_cmd} --forget-refunds --tolerance 0.9 --max-lag-days 0"
    )[2]
    assert (
        freshness_errors
        == "dau (product) did not pass: fresh\nstorage_gb_active (platform) did not pass: fresh\n"
    )

    assert tallyseal(certify_cmd)[0] == 0
    assert tallyseal(f"verify {evidence_arg}")[0] == 1
    assert tallyseal(f"pack {evidence_arg}")[0] == 0
    assert tallyseal(f"verify {evidence_arg}")[0] == 0
    (tmp_path / "evidence" / "scorecard.md").write_text("all is well")
    exit_code, stdout, _ = tallyseal(f"verify {evidence_arg}")
    assert exit_code == 1 and "scorecard.md|changed" in stdout


def test_daily_job_stops_on_failed_checks_unless_inputs_are_screened(
    tallyseal, odd_dir, tmp_path
):
    daily_cmd = f"daily --registry {odd_dir}/metric_registry.parquet --output {tmp_path}/run {PERIOD_ARGS}"
    exit_code, stdout, _ = tallyseal(f"{daily_cmd} --inputs {odd_dir}")
    assert exit_code == 1 and "test: failed" in stdout and "certify: skipped" in stdout
    assert (
        tallyseal(f"test --inputs {odd_dir} --warehouse {tmp_path}/run/warehouse")[0]
        == 1
    )
    assert tallyseal(f"{daily_cmd} --inputs {odd_dir} --stage certify")[0] == 2

    assert (
        tallyseal(
            f"screen --inputs {odd_dir} --output {tmp_path}/screened {PERIOD_ARGS}"
        )[0]
        == 0
    )
    assert tallyseal(f"{daily_cmd} --inputs {tmp_path}/screened --screened")[0] == 0


def test_failed_daily_run_withdraws_previous_evidence(
    tallyseal, clean_dir, odd_dir, tmp_path
):
    daily_cmd = f"daily --registry {clean_dir}/metric_registry.parquet --output {tmp_path} {PERIOD_ARGS}"
    assert tallyseal(f"{daily_cmd} --inputs {clean_dir}")[0] == 0
    assert tallyseal(f"verify --evidence {tmp_path}/evidence")[0] == 0

    assert tallyseal(f"{daily_cmd} --inputs {odd_dir}")[0] == 1
    assert (
        not any((tmp_path / "evidence").iterdir())
        and not (tmp_path / "alerts.parquet").exists()
    )
    assert tallyseal(f"verify --evidence {tmp_path}/evidence")[0] == 1
    assert len(list((tmp_path / "withdrawn").rglob("metric_certificate_*.json"))) == 8


def test_custom_metric_is_certified_from_project_config_only(tallyseal, tmp_path):
    charges = [
        *CLEAN_TABLES["subscriptions"],
        (1, 1, "pro", date(2025, 1, 1), 24.0, datetime(2025, 1, 1)),
    ]
    input_dir = write_tables(
        tmp_path / "inputs", CLEAN_TABLES | {"subscriptions": charges}
    )
    project_dir = shutil.copytree(
        Path(__file__).parents[1] / "examples" / "own_metrics", tmp_path / "project"
    )

    def append_to_file(name, text):
        with open(project_dir / name, "a") as file:
            file.write(text)

    append_to_file(
        "metrics.toml",
        '[[metric]]\nname = "cover"\ntype = "ratio"\nnumerator = "gross_mrr"\n',
    )
    daily_cmd = f"daily --project {project_dir} --inputs {input_dir} --output {tmp_path}/run {PERIOD_ARGS}"
    assert tallyseal(daily_cmd)[0] == 2

    append_to_file("metrics.toml", 'denominator = "refunded_mrr"\n')
    append_to_file("registry.csv", "cover,billing,month,ratio,metrics.toml,\n")
    cover_sql = "SELECT month_start, try_divide(sum(mrr_amount), sum(refund_amount)) FROM {fct_subscription_revenue}"
    append_to_file(
        "golden/cover.sql",
        f"{cover_sql} GROUP BY month_start HAVING sum(refund_amount) != 0",
    )
    exit_code, stdout, _ = tallyseal(daily_cmd)
    assert (
        exit_code == 0
        and "test: success (30 items" in stdout
        and "certify: success (6 items" in stdout
    )


def test_long_series_is_not_truncated(spark, tallyseal, tmp_path):
    usage_rows = [(1, date(2025, 1, 1) + timedelta(days), 1, 0) for days in range(365)]
    command = (
        f"metric dau --warehouse {write_tables(tmp_path, {USAGE_FACT: usage_rows})}"
    )
    assert tallyseal(command)[1].count("|2025-") == 365
    assert tallyseal(f"{command} --save-to {tmp_path}")[0] == 0
    assert spark.read.parquet(f"{tmp_path}/dau.parquet").count() == 365


def test_result_is_paginated_without_collecting_to_driver(
    spark, tallyseal, tmp_path, monkeypatch
):
    users = [
        (user_id, None, None, None, datetime(2026, 1, 1)) for user_id in range(2500)
    ]
    for method_name in ("collect", "show", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(spark.range(0)),
            method_name,
            lambda *_, **__: pytest.fail("the result was gathered"),
        )
    _, stdout, _ = tallyseal(
        f"query dim_user --inputs {write_tables(tmp_path, {'users': users})}"
    )
    assert stdout.count("|NULL   |") == 2500 and stdout.count("|user_id|") == 3


def test_swapped_columns_and_skipped_files_are_reported(tallyseal, tmp_path):
    # Synthetic input files.
    (users_dir := tmp_path / "csv" / "users").mkdir(parents=True)
    (users_dir / "right.csv").write_text(
        'user_id,"signup_date",country,acquisition_channel\n1,2026-01-01,NZ,ads\n'
    )
    (users_dir / "_SUCCESS").touch()
    load_cmd = f"load --csv {tmp_path}/csv --output {tmp_path}/tables"
    check_cmd = f"check-csv --csv {tmp_path}/csv"
    assert tallyseal(load_cmd)[0] == tallyseal(check_cmd)[0] == 0

    (users_dir / "swapped.csv").write_text(
        "user_id,signup_date,acquisition_channel,country\n2,2026-01-01,ads,NZ\n"
    )
    (users_dir / "_late.csv").write_text(
        "user_id,signup_date,country,acquisition_channel\n3,2026-01-01,NZ,ads\n"
    )
    exit_code, stdout, stderr = tallyseal(load_cmd)
    assert (
        exit_code == 1
        and "users/_late.csv" in stdout
        and "against their own header" in stderr
    )
    exit_code, stdout, _ = tallyseal(check_cmd)
    assert exit_code == 1 and stdout.count("swapped.csv") == stdout.count("moved") == 2


def test_csv_files_are_certified_in_one_step(tallyseal, clean_dir, tmp_path):
    (tmp_path / "csv").mkdir()
    for feed, fields in FEED_FIELDS.items():
        with open(tmp_path / "csv" / f"{feed}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [fields, *(row[:-1] for row in CLEAN_TABLES[feed])]
            )
    registry_arg = f"--registry {clean_dir}/metric_registry.parquet"
    assert (
        tallyseal(
            f"certify-csv --csv {tmp_path}/csv {registry_arg} --output {tmp_path}/out {PERIOD_ARGS}"
        )[0]
        == 0
    )
    assert (
        len(list((tmp_path / "out" / "evidence").rglob("metric_certificate_*.json")))
        == 8
    )


def test_runs_builtin_query_by_name(spark, tallyseal, clean_dir, tmp_path):
    assert (
        tallyseal(f"query metric_mau --inputs {clean_dir} --save-to {tmp_path}")[0] == 0
    )
    assert spark.read.parquet(f"{tmp_path}/metric_mau.parquet").count() == 3

    one_day_arg = "--period 2026-01-05 2026-01-05 2026-01-05"
    assert (
        "|mau   |2026-01-01|3.0"
        in tallyseal(f"query golden_mau --inputs {clean_dir} {one_day_arg}")[
            1
        ].splitlines()[-3]
    )
    assert tallyseal(f"query metric_mau --inputs {clean_dir} {one_day_arg}")[0] == 2
    assert tallyseal(f"query nonsense --inputs {clean_dir}")[0] == 2


def test_merged_and_published_facts_reconcile_only_with_their_own_inputs(
    tallyseal, clean_dir, odd_dir, tmp_path
):
    assert tallyseal(f"merge --inputs {clean_dir} --output {tmp_path}/merged")[0] == 0
    assert (
        tallyseal(
            f"publish --warehouse {tmp_path}/merged --output {tmp_path}/published"
        )[0]
        == 0
    )
    assert (
        tallyseal(f"tieout --inputs {clean_dir} --warehouse {tmp_path}/published")[0]
        == 0
    )
    assert (
        tallyseal(f"tieout --inputs {odd_dir} --warehouse {tmp_path}/published")[0] == 1
    )


def test_streams_process_available_files_and_terminate(
    spark, tallyseal, clean_dir, tmp_path
):
    (tmp_path / "inbox" / "usage_events").mkdir(parents=True)
    shutil.copy(
        f"{clean_dir}/usage_events.parquet", tmp_path / "inbox" / "usage_events"
    )
    assert (
        tallyseal(
            f"stream usage-fact --inbox {tmp_path}/inbox --output {tmp_path}/facts"
        )[0]
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/facts/fct_usage_daily.parquet").count() == 12

    _, stdout, _ = tallyseal(
        f"watch --inbox {tmp_path}/inbox --inputs {clean_dir} --output {tmp_path}/checks"
    )
    assert "2026-04-01|12 " in stdout and "PASS" in stdout
