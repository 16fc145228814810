"""Manage the evidence folder of a certification run::

    certificates/metric=<metric>/metric_certificate_<metric>.json
    periods.parquet     only for per-period certification
    scorecard.md
    MANIFEST.sha256

These artifacts form one bundle. A run first archives the previous run's artifacts, so the folder never mixes output
from two runs. The scorecard is written last: a bundle without one comes from an interrupted run and cannot be sealed
with a manifest.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from tallyseal.evidence.certificate_files import (
    CERTIFICATE_FILE,
    readable_certificates,
    verify_checksums,
)
from tallyseal.evidence.manifests import (
    IS_PACKED,
    MANIFEST,
    MANIFEST_LINE,
    compare_files,
    manifest_entries,
)
from tallyseal.evidence.reports import scorecard_lines
from tallyseal.functions.canonical_json import KEEP_NULLS
from tallyseal.operators.combine import union_by_name
from tallyseal.sources.files import (
    percent_decode_sql,
    create_reader_without_checksums,
    write_file_per_key,
    write_text_file,
)
from tallyseal.sources.listing import compute_file_digests
from tallyseal.sources.scratch import stored
from tallyseal.sources.storage import Storage
from tallyseal.sources.tables import TableFolder, create_empty_df, create_literal_df

CERTIFICATES = "certificates"
PERIODS = "periods"
SCORECARD = "scorecard.md"

# Artifacts are archived in this order, so an interruption never leaves a partial bundle that looks sealed or complete.
_RESULT_ARTIFACTS = (CERTIFICATES, f"{PERIODS}.parquet")
_ALL_ARTIFACTS = (MANIFEST, SCORECARD, *_RESULT_ARTIFACTS)

_SCORECARD_HEADER = "# Metric scorecard\n\n| Metric | Owner | Status | Variance | Checksum |\n|---|---|---|--:|---|"


class IncompleteEvidence(RuntimeError):
    """Raised when a folder contains only some of a certification run's artifacts."""


@dataclass(frozen=True)
class EvidenceFolder:
    """Writes, seals and audits the evidence under ``path``. Sealing and auditing work on any folder of files."""

    spark: SparkSession
    path: str

    def replace(
        self,
        certificates: DataFrame,
        periods: DataFrame | None = None,
        on_stored: Callable[[str], None] = lambda artifact: None,
    ) -> None:
        """Replace the folder's evidence with the given results, calling ``on_stored`` after each artifact is written.

        Both DataFrames are read more than once and must not be derived from this folder. Other files are left untouched.
        """
        self.withdraw(f"{self.path.rstrip('/')}.withdrawn/{uuid.uuid4().hex}")
        if periods is not None:
            TableFolder(self.spark, self.path).write(PERIODS, periods)
            on_stored(PERIODS)
        self._write_certificates(certificates)
        on_stored(CERTIFICATES)
        self._write_scorecard(certificates)
        on_stored(SCORECARD)

    def withdraw(self, archive_dir: str) -> None:
        """Move the current evidence to a new archive folder. A sealed bundle can still be verified there."""
        storage = Storage(self.spark)
        for path in (f"{self.path}/{artifact}" for artifact in _ALL_ARTIFACTS):
            if storage.exists(path):
                storage.move_into(path, archive_dir)

    def certificates(self) -> DataFrame:
        """Return the readable certificates, with ``file_name`` set to the relative path used in the manifest."""
        readable_df = readable_certificates(self._certificate_files())
        return readable_df.drop("file_name").withColumnRenamed("listed_as", "file_name")

    def pack(self) -> None:
        """Seal the folder by writing a checksum manifest of all its files, including any added externally."""
        if any(map(self.has, _RESULT_ARTIFACTS)) and not self.has(SCORECARD):
            raise IncompleteEvidence(
                f"the certification in {self.path} did not finish; run it again before sealing"
            )
        # A global sort reads its input twice, so materialize the digests to hash each file only once.
        sorted_df = stored(self._packable()).orderBy("file_name")
        write_text_file(
            sorted_df.selectExpr(f"{MANIFEST_LINE} AS line"), f"{self.path}/{MANIFEST}"
        )

    def has(self, artifact: str) -> bool:
        """Return whether an artifact, such as the scorecard or manifest, exists."""
        return Storage(self.spark).exists(f"{self.path}/{artifact}")

    def manifest(self) -> DataFrame:
        """Return the ``digest`` and ``file_name`` of each manifest entry."""
        lines = create_reader_without_checksums(self.spark).text(
            f"{self.path}/{MANIFEST}", lineSep="\n"
        )
        return manifest_entries(lines.toDF("line"))

    def audit(self) -> DataFrame:
        """Compare the files in a sealed folder against its manifest."""
        manifest_df = self.manifest().withColumn("listed", lit(True))
        return compare_files(
            union_by_name(
                [manifest_df, self._packable().withColumn("listed", lit(False))]
            )
        )

    def verify_certificates(self) -> DataFrame:
        """Verify each certificate file against its embedded checksum."""
        return verify_checksums(self._certificate_files()).selectExpr(
            "listed_as AS file_name", "verdict"
        )

    def _write_certificates(self, certificates: DataFrame) -> None:
        """Write one JSON file per metric."""
        files = certificates.select(
            "metric", to_json(struct("*"), KEEP_NULLS).alias("content")
        )
        write_file_per_key(
            files, "metric", f"{self.path}/{CERTIFICATES}", CERTIFICATE_FILE
        )

    def _write_scorecard(self, certificates: DataFrame) -> None:
        """Write a Markdown table of metrics sorted by name, with a footer of certified and total counts."""
        lines = scorecard_lines(certificates)
        cells_sql = ", ".join(f"coalesce({name}, '')" for name in lines.columns)
        footer_sql = (
            r"concat('\nCertified: ', count_if(status = 'CERTIFIED'), ' of ', count(*))"
        )
        sections = [
            create_literal_df(
                self.spark, [(0, _SCORECARD_HEADER)], "section int, line string"
            ),
            lines.selectExpr(
                "1 AS section",
                "metric",
                f"concat('| ', concat_ws(' | ', {cells_sql}), ' |') AS line",
            ),
            lines.selectExpr("2 AS section", f"{footer_sql} AS line"),
        ]
        # Sorting in a single partition is safe: there is one line per metric, and the registry is manually maintained.
        sorted_df = (
            union_by_name(sections)
            .repartition(1)
            .sortWithinPartitions("section", "metric")
        )
        write_text_file(sorted_df, f"{self.path}/{SCORECARD}")

    def _certificate_files(self) -> DataFrame:
        """Read the certificate files in the archive schema, adding each file's manifest path as ``listed_as``."""
        folder = f"{self.path}/{CERTIFICATES}"
        if not Storage(self.spark).exists(folder):
            return create_empty_df(
                self.spark, "file_name string, listed_as string, content string"
            )
        path_sql = percent_decode_sql("_metadata.file_path")
        files = create_reader_without_checksums(self.spark).text(
            folder, wholetext=True, recursiveFileLookup=True
        )
        return files.selectExpr(
            f"substring_index({path_sql}, '/', -1) AS file_name",
            f"substring_index({path_sql}, '/', -3) AS listed_as",
            "value AS content",
        )

    def _packable(self) -> DataFrame:
        return compute_file_digests(self.spark, self.path).filter(IS_PACKED)
