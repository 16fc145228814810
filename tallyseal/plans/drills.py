"""Drills that verify the controls: metric definition bug injection, crash recovery, and point-in-time replay."""

from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, lit

from tallyseal.certification.certificates import with_verdicts
from tallyseal.evidence.folder import CERTIFICATES, SCORECARD, EvidenceFolder
from tallyseal.evidence.manifests import MANIFEST
from tallyseal.metrics.saas import SAAS_CATALOG, inject_refund_bug
from tallyseal.operators.combine import union_by_name
from tallyseal.plans.certify import certify_warehouse
from tallyseal.plans.daily import DailyRun
from tallyseal.settings import DAILY_RUN_HOUR
from tallyseal.sources.schemas import FEEDS, SCHEMAS
from tallyseal.sources.scratch import checkpointed
from tallyseal.sources.storage import Storage
from tallyseal.sources.tables import TableFolder, TableProvider, create_empty_df


class SimulatedCrash(BaseException):
    """Simulates a killed process. Subclasses ``BaseException`` so that stages do not retry it."""


def run_refund_bug_drill(
    warehouse: TableProvider, registry: DataFrame, evidence: EvidenceFolder, as_of: date
) -> DataFrame:
    """Certify into the same folder three times: with correct definitions, with refunds ignored, and after the fix."""
    phases = {
        "clean": SAAS_CATALOG,
        "broken": inject_refund_bug(SAAS_CATALOG),
        "restored": SAAS_CATALOG,
    }
    return union_by_name(
        certify_warehouse(warehouse, registry, evidence, as_of, catalog).withColumn(
            "phase", lit(phase)
        )
        for phase, catalog in phases.items()
    )


def run_restart_drill(run: DailyRun) -> DataFrame:
    """Crash a run between the certificate and scorecard writes, restart it, and summarize the stored evidence.

    For each metric, ``copies`` counts its stored certificates and ``packed`` indicates whether all match the manifest.
    """

    def crash_after_certificates(artifact: str) -> None:
        if artifact == CERTIFICATES:
            raise SimulatedCrash

    with suppress(SimulatedCrash):
        replace(run, on_evidence_stored=crash_after_certificates).run()
    *_, pack_result = run.run()

    certificates = with_verdicts(run.evidence.certificates())
    if pack_result.status == "success":
        certificates = certificates.join(run.evidence.audit(), "file_name", "left")
    else:
        certificates = certificates.withColumn("verdict", lit("unlisted"))
    return certificates.groupBy("metric").agg(
        *(F.max(name).alias(name) for name in ("semantic_value", "reference_value")),
        bool_and("certified").alias("certified"),
        count("*").alias("copies"),
        expr("bool_and(verdict <=> 'intact') AS packed"),
    )


def get_inputs_as_of(inputs: TableProvider, as_of: date) -> TableProvider:
    """Filter the feeds to rows loaded by the daily job's run time on the morning after ``as_of``."""
    cutoff_ts = f"TIMESTAMP_NTZ '{as_of + timedelta(days=1)} {DAILY_RUN_HOUR}:00:00'"
    return {feed: inputs[feed].filter(f"loaded_at <= {cutoff_ts}") for feed in FEEDS}


def snapshot_evidence(run: DailyRun) -> DataFrame:
    """Snapshot each registered metric's state in the run folder, checkpointed so that later runs do not change it."""
    folder = TableFolder(run.spark, run.folder)
    has_alerts = Storage(run.spark).exists(folder.path("alerts"))
    alerts_df = (
        folder["alerts"]
        if has_alerts
        else create_empty_df(run.spark, SCHEMAS["alerts"])
    )
    return checkpointed(
        run.registry.select("metric")
        .join(with_verdicts(run.evidence.certificates()), "metric", "left")
        .join(alerts_df.selectExpr("metric", "true AS alerted"), "metric", "left")
        .select(
            lit(run.period.as_of).alias("as_of"),
            "metric",
            lit(run.failed_stage()).cast("string").alias("failed_stage"),
            "semantic_value",
            "reference_value",
            "certified",
            lit(run.evidence.has(SCORECARD)).alias("has_scorecard"),
            lit(run.evidence.has(MANIFEST)).alias("has_manifest"),
            col("alerted").isNotNull().alias("has_alert"),
        )
    )
