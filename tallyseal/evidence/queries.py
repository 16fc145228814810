"""Predefined audit and report queries over the evidence file archive."""

from pyspark.sql import DataFrame, SparkSession

from tallyseal.evidence import certificate_files
from tallyseal.evidence.manifests import ManifestStore, audit_bundles
from tallyseal.evidence.reports import bundle_scorecards, find_active_alerts
from tallyseal.sources.scratch import new_scratch_path
from tallyseal.sources.tables import TableFolder


def read_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gate results of all readable certificates. Unreadable files go to a quarantine table."""
    output = TableFolder(spark, new_scratch_path(spark, "certificate-import"))
    certificate_files.import_certificates(_archive(spark, data_dir), output)
    certificate_cols = [
        "metric",
        "owner",
        "as_of",
        "semantic_value",
        "reference_value",
        "variance_pct",
    ]
    gates = certificate_files.gate_results(output["archived_certificates"])
    return gates.select(
        "file_id",
        "gate_no",
        "bundle_id",
        *certificate_cols,
        "gate_name",
        "gate_status",
        "gate_detail"
    )


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard for each bundle."""
    return bundle_scorecards(
        certificate_files.readable_certificates(_archive(spark, data_dir))
    )


def owner_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncertified metrics in each team's latest run, with owner, failed gates and failure start date."""
    return find_active_alerts(
        certificate_files.readable_certificates(_archive(spark, data_dir))
    )


def verify_certificate_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each certificate against its embedded checksum."""
    return certificate_files.verify_checksums(_archive(spark, data_dir)).select(
        "file_id", "bundle_id", "verdict"
    )


def verify_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the files of each sealed bundle as intact, changed, missing or unlisted."""
    return audit_bundles(_archive(spark, data_dir))


def pack_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seal every bundle that has no manifest, and return the new manifests."""
    store = ManifestStore(spark, new_scratch_path(spark, "manifests"))
    store.seal(_archive(spark, data_dir))
    return store.read()


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)["evidence_files"]
