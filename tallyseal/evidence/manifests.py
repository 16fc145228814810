"""Bundle manifests with a SHA-256 digest per file, in ``sha256sum --check`` format.

Files are hashed map-side, so only names and digests are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyseal.operators.skew import skewed_lookup
from tallyseal.sources.storage import Storage
from tallyseal.sources.tables import TableFolder, append_parquet

MANIFEST = "MANIFEST.sha256"

# Filter for the files included in a manifest, and the format of each manifest line.
IS_PACKED = f"NOT startswith(file_name, '.') AND NOT endswith(file_name, '{MANIFEST}')"
MANIFEST_LINE = "concat(digest, '  ', file_name)"

_IS_MANIFEST = f"file_name = '{MANIFEST}'"
_IS_ENTRY = "line RLIKE '(?s)^[0-9a-f]{64}  .'"
_LINE_DIGEST = "left(line, 64) AS digest"
_LINE_NAME = "substr(line, 67) AS file_name"


def manifest_entries(lines: DataFrame) -> DataFrame:
    """Parse ``digest`` and ``file_name`` from each manifest ``line``, ignoring malformed lines."""
    return lines.filter(_IS_ENTRY).selectExpr(_LINE_DIGEST, _LINE_NAME)


def compare_files(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a ``verdict`` per ``file_name``: ``intact``, ``changed``, ``missing`` or ``unlisted``.

    An entry's ``digest`` comes from a manifest if ``listed`` is true, and from the current file content otherwise.
    """
    verdict = F.expr("""
        CASE
            WHEN bool_and(listed) THEN 'missing'
            WHEN NOT bool_or(listed) THEN 'unlisted'
            WHEN min(digest) = max(digest) THEN 'intact'
            ELSE 'changed'
        END""")
    return entries.groupBy(*by, "file_name").agg(verdict.alias("verdict"))


def audit_bundles(files: DataFrame) -> DataFrame:
    """Verify each sealed bundle in an archive against its manifest, in a single pass over the file contents."""
    manifest_lines_sql = rf"""
        if(
            listed,
            filter(split(content, '\n'), line -> {_IS_ENTRY}),
            array(concat(sha2(content, 256), '  ', file_name)))"""
    entries = (
        files.selectExpr("*", f"{_IS_MANIFEST} AS listed")
        .filter(f"listed OR {IS_PACKED}")
        .selectExpr(
            "bundle_id", "listed", f"explode_outer({manifest_lines_sql}) AS line"
        )
        .filter("line IS NOT NULL")
        .selectExpr("bundle_id", "listed", _LINE_DIGEST, _LINE_NAME)
    )
    sealed_ids = files.filter(_IS_MANIFEST).select("bundle_id").distinct()
    return compare_files(
        skewed_lookup(entries, sealed_ids, ["bundle_id"], "inner"), by=["bundle_id"]
    )


@dataclass(frozen=True)
class ManifestStore:
    """Stores manifests of archived bundles as one row per file, to support bundles of any size."""

    spark: SparkSession
    folder: str

    def seal(self, files: DataFrame) -> None:
        """Append manifests for bundles that have none. Bundles are never resealed, as that would hide later changes."""
        sealed_ids = files.filter(_IS_MANIFEST).select("bundle_id")
        if Storage(self.spark).exists(self._tables.path("manifest_entries")):
            sealed_ids = sealed_ids.union(
                self._tables["manifest_entries"].select("bundle_id")
            )

        # Excluded files produce a null entry, so a bundle containing only excluded files is still sealed.
        fields = {
            "file_name": "file_name",
            "size": "bigint(octet_length(content))",
            "digest": "sha2(content, 256)",
        }
        entry_exprs = (
            f"if({IS_PACKED}, {expr}, NULL) AS {name}" for name, expr in fields.items()
        )
        entries = files.selectExpr("bundle_id", *entry_exprs)
        flagged = skewed_lookup(
            entries,
            sealed_ids.distinct().withColumn("sealed", lit(True)),
            ["bundle_id"],
        )
        unsealed = (
            flagged.filter("sealed IS NULL")
            .drop("sealed")
            .hint("rebalance", "bundle_id")
        )
        append_parquet(
            unsealed.sortWithinPartitions("bundle_id", "file_name").write,
            self._tables.path("manifest_entries"),
        )

    def read(self, bundle_id: int | None = None) -> DataFrame:
        """Return the ``manifest`` text, ``file_count`` and ``total_bytes`` for all bundles, or only for ``bundle_id``.

        Each manifest is a single string of about 100 bytes per file. For millions of files, use :meth:`export`.
        """
        entries = self._tables["manifest_entries"]
        if bundle_id is not None:
            entries = entries.filter(col("bundle_id") == bundle_id)
        sorted_entries = f"sort_array(collect_list(nvl2(digest, struct(file_name, {MANIFEST_LINE} AS line), NULL)))"
        return entries.groupBy("bundle_id").agg(
            F.expr("count(digest) AS file_count"),
            F.expr("coalesce(sum(size), 0) AS total_bytes"),
            F.expr(
                rf"concat(array_join({sorted_entries}.line, '\n'), '\n') AS manifest"
            ),
        )

    def export(self, bundle_id: int, output_dir: str) -> None:
        """Write one bundle's manifest to a new directory, as part files to be concatenated in file name order."""
        entries = self._tables["manifest_entries"].filter(
            f"bundle_id = {bundle_id:d} AND digest IS NOT NULL"
        )
        entries.orderBy("file_name").selectExpr(MANIFEST_LINE).write.text(output_dir)

    @property
    def _tables(self) -> TableFolder:
        return TableFolder(self.spark, self.folder)
