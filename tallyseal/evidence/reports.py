"""Human-readable reports: bundle scorecards and alerts for the owners of failing metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from tallyseal.certification.certificates import FAILED_GATES, IS_CERTIFIED
from tallyseal.functions.comparison import variance_text
from tallyseal.operators.ranking import add_group_row_number
from tallyseal.operators.skew import salted_lookup
from tallyseal.sources.scratch import checkpointed

_CHECKSUM_PREFIX_LENGTH = 12

# Report STALE separately from FAILED, since late source data does not require the owner to change the definition.
_ALERT_STATUS = "if(failed_gates = 'fresh', 'STALE', 'FAILED') AS status"


def scorecard_lines(certificates: DataFrame, *key_cols: str) -> DataFrame:
    """Return one scorecard row per certificate, using the stored values without verifying them."""
    return certificates.select(
        *key_cols,
        "metric",
        "owner",
        expr(f"if({IS_CERTIFIED}, 'CERTIFIED', 'FAILED') AS status"),
        variance_text("variance_pct").alias("variance_text"),
        expr(f"left(checksum, {_CHECKSUM_PREFIX_LENGTH}) AS checksum_prefix"),
    )


def bundle_scorecards(certificates: DataFrame) -> DataFrame:
    """Return each bundle's scorecard rows, numbered in metric order, with its certified and total counts."""
    lines = scorecard_lines(certificates, "bundle_id", "file_id")
    count_conditions = {
        "certified_count": "status = 'CERTIFIED'",
        "total_count": "true",
    }
    numbered = add_group_row_number(
        lines, "bundle_id", ["metric", "file_id"], "position", count_conditions
    )
    display_cols = lines.drop("bundle_id", "file_id").columns
    return numbered.selectExpr(
        "bundle_id", "int(position) AS position", *display_cols, *count_conditions
    )


def format_alert_lines(run_alerts: DataFrame) -> list[str]:
    """Format one run's :func:`alerts` as text lines. Collects at most one row per registry entry."""
    return sorted(
        f"{row.metric} ({row.owner}) did not pass: {row.failed_gates}"
        for row in run_alerts.collect()
    )


def alerts(certificates: DataFrame) -> DataFrame:
    """Return the uncertified metrics of one run, with their owners and failed gates."""
    failing = certificates.filter(f"NOT {IS_CERTIFIED}").selectExpr(
        "*", f"{FAILED_GATES} AS failed_gates"
    )
    return failing.selectExpr("metric", "owner", "as_of", _ALERT_STATUS, "failed_gates")


def find_active_alerts(certificates: DataFrame) -> DataFrame:
    """Return each team's metrics whose latest certificate failed, with the length and start of the failure streak.

    The streak consists of all runs after the last pass, so two aggregations find it without sorting the history.
    """
    outcome_sql = f"""struct(
        struct(as_of, bundle_id) AS place, owner, {IS_CERTIFIED} AS passed, {FAILED_GATES} AS failed_gates)"""
    history = checkpointed(
        certificates.selectExpr(
            "team", "metric", "bundle_id", "file_id", f"{outcome_sql} AS outcome"
        )
        .groupBy("team", "metric", "bundle_id")
        .agg(max_by("outcome", "file_id").alias("outcome"))
        .select("team", "metric", "outcome.*")
    )
    last_passes = (
        history.filter("passed")
        .groupBy("team", "metric")
        .agg(F.max("place").alias("last_pass"))
    )
    failures = salted_lookup(
        history.filter("NOT passed"), last_passes, ["team", "metric"], ["place"]
    )
    return (
        failures.filter("last_pass IS NULL OR place > last_pass")
        .groupBy("team", "metric")
        .agg(
            expr("max(struct(place, owner, failed_gates)) AS latest"),
            expr("count(*) AS failing_runs"),
            expr("min(place).as_of AS failing_since"),
        )
        .select("*", "latest.*")
        .selectExpr(
            "team",
            "metric",
            "owner",
            "place.as_of",
            _ALERT_STATUS,
            "failed_gates",
            "failing_runs",
            "failing_since",
        )
    )
