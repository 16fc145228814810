"""Certification as a service: other teams submit runs with their own metric definitions and totals."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyseal.certification import gates
from tallyseal.certification.certificates import issue
from tallyseal.functions.canonical_json import KEEP_NULLS
from tallyseal.operators.skew import skewed_lookup
from tallyseal.session import run_concurrently
from tallyseal.settings import DEFAULT_LIMITS, GateLimits
from tallyseal.sources.schemas import CERTIFICATE_SCHEMA, USAGE_FACT
from tallyseal.sources.scratch import stored
from tallyseal.sources.storage import Storage
from tallyseal.sources.tables import TableFolder

_MIN_BUCKETS = 8
_CERTIFICATES_PER_BUCKET = 100_000


def find_unmatched_names_by_run(
    readings: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Return each run's metric names that are registered but not defined, or defined but not registered."""
    return gates.stray_names(readings, definitions, by=["run_id"])


def evaluate_governance(runs: DataFrame, unmatched_names: DataFrame) -> DataFrame:
    """Add the ``governed`` gate and the lists of undefined and unregistered metrics to each run."""
    joined_df = runs.join(
        gates.summarize_name_mismatches(unmatched_names, by=["run_id"]),
        "run_id",
        "left",
    )
    filled_df = joined_df.fillna("", ["undefined_metrics", "unregistered_metrics"])
    return filled_df.withColumn("governed", gates.governed_gate(name_all=False))


def evaluate_freshness(
    readings: DataFrame, runs: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Join readings to their runs and add the ``fresh`` gate. Readings with no matching run are dropped."""
    source = expr(f"if(source_name = '{USAGE_FACT}', usage_source, revenue_source)")
    joined_df = skewed_lookup(gates.with_source(readings), runs, ["run_id"])
    return gates.with_fresh_gate(joined_df.withColumn("source", source), limits)


def certify_runs(
    runs: DataFrame,
    readings: DataFrame,
    unmatched_names: DataFrame,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Issue one certificate per reading of a known run, given each run's unmatched metric names."""
    # Materialize the runs so they are evaluated once and their size is known. Drop the unbounded lists of unmatched names.
    governed_df = stored(
        evaluate_governance(runs, unmatched_names).select(*runs.columns, "governed")
    )
    evaluated_df = evaluate_freshness(readings, governed_df, limits).filter(
        "as_of IS NOT NULL"
    )
    return issue(
        gates.with_reconciled_gate(evaluated_df, limits), keys=["reading_id", "run_id"]
    )


@dataclass(frozen=True)
class CertificateStore:
    """JSON Lines store for the certificates of many runs, with lookup by run and metric.

    Partitioning by run would create millions of small files, so runs are hashed into buckets and a lookup reads only
    one. The bucket count scales with the number of certificates. The unmatched metric names that caused gate failures
    are stored alongside the certificates.
    """

    spark: SparkSession
    folder: str

    def issue(
        self,
        runs: DataFrame,
        readings: DataFrame,
        definitions: DataFrame,
        limits: GateLimits = DEFAULT_LIMITS,
    ) -> None:
        """Certify the runs and overwrite the stored certificates and unmatched metric names."""
        tables = TableFolder(self.spark, self.folder)
        write_unmatched = partial(
            tables.write,
            "stray_names",
            find_unmatched_names_by_run(readings, definitions),
        )
        num_readings, _ = run_concurrently(
            self.spark, [readings.count, write_unmatched]
        )
        num_buckets = max(_MIN_BUCKETS, num_readings // _CERTIFICATES_PER_BUCKET)
        (
            certify_runs(runs, readings, tables["stray_names"], limits)
            .withColumn("run_bucket", expr(f"pmod(xxhash64(run_id), {num_buckets})"))
            .hint("rebalance", "run_bucket")
            .write.mode("overwrite")
            .options(partitionOverwriteMode="static", **KEEP_NULLS)
            .partitionBy("run_bucket")
            .json(self._path)
        )
        Storage(self.spark).write_note(f"{self._path}/_buckets", str(num_buckets))

    def read(self, run_id: int | None = None, metric: str | None = None) -> DataFrame:
        """Read the certificates, optionally filtered by run, metric or both."""
        schema = (
            f"reading_id bigint, run_id bigint, {CERTIFICATE_SCHEMA}, run_bucket bigint"
        )
        df = self.spark.read.schema(schema).json(self._path, mode="FAILFAST")
        if run_id is not None:
            num_buckets = Storage(self.spark).read_note(f"{self._path}/_buckets")
            df = df.filter(
                f"run_bucket = pmod(xxhash64({run_id:d}L), {num_buckets}) AND run_id = {run_id:d}L"
            )
        if metric is not None:
            df = df.filter(col("metric") == metric)
        return df.drop("run_bucket")

    def stray_names(self, run_id: int) -> DataFrame:
        """Return the unmatched metric names that caused a run to fail the ``governed`` gate."""
        return TableFolder(self.spark, self.folder)["stray_names"].filter(
            col("run_id") == run_id
        )

    @property
    def _path(self) -> str:
        return f"{self.folder}/certificates.json"
