"""The daily job: build, test, certify and pack, stopping at the first stage that fails.

All output goes to a single run folder, and each stage reads only what upstream stages wrote there::

    warehouse/       tables, the check report, and the failing rows of each query check
    evidence/        certificates, scorecard and manifest
    alerts.parquet   uncertified metrics and their owners
    stages.json      results of completed stages
    withdrawn/       archived reports and evidence from earlier attempts, no longer valid
"""

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyseal.certification.certificates import IS_CERTIFIED
from tallyseal.evidence.folder import CERTIFICATES, EvidenceFolder
from tallyseal.evidence.reports import alerts, format_alert_lines
from tallyseal.golden.series import golden_series
from tallyseal.metrics.definitions import Catalog, DefinitionError
from tallyseal.metrics.project import MetricProject
from tallyseal.metrics.saas import SAAS_CATALOG
from tallyseal.plans.build import (
    VIOLATIONS,
    build,
    check_warehouse,
    describe_failed_checks,
)
from tallyseal.plans.certify import certify_warehouse
from tallyseal.quality.checks import Check
from tallyseal.quality.query_checks import QueryCheck
from tallyseal.quality.suite import WAREHOUSE_CHECKS
from tallyseal.settings import DEFAULT_LIMITS, GateLimits, ReportingPeriod
from tallyseal.sources.storage import Storage
from tallyseal.sources.tables import TableFolder, TableProvider
from tallyseal.warehouse.models import GoldenValuesBuilder, StoredWarehouse
from tallyseal.warehouse.own_models import CustomModel

STAGES = ("build", "test", "certify", "pack")

# Stage outputs, other than the evidence, that become stale when the warehouse changes.
_STAGE_FINDING_PATHS = {
    "test": ("warehouse/check_report.parquet", f"warehouse/{VIOLATIONS}"),
    "certify": ("alerts.parquet",),
}

_log = logging.getLogger(__name__)


class StageResult(NamedTuple):
    """The outcome of a pipeline stage.

    ``status`` is ``success``, ``failed`` or ``skipped``. Items are fact rows, checks, metrics or certificates,
    depending on the stage.
    """

    stage: str
    status: str
    item_count: int | None = None
    failed_items: int | None = None


class StageNotReady(RuntimeError):
    """Raised when a stage is run before its upstream stage has succeeded."""


@dataclass(frozen=True)
class DailyRun:
    """A daily pipeline run in one folder. A scheduler may call :meth:`run`, or :meth:`run_stage` once per stage."""

    spark: SparkSession
    inputs: TableProvider
    registry: DataFrame
    folder: str
    period: ReportingPeriod
    catalog: Catalog = SAAS_CATALOG
    limits: GateLimits = DEFAULT_LIMITS
    golden: GoldenValuesBuilder = golden_series
    checks: Sequence[Check | QueryCheck] = WAREHOUSE_CHECKS
    own_models: Sequence[CustomModel] = ()
    retries: int = 2
    retry_delay_seconds: float = 5
    on_evidence_stored: Callable[[str], None] = lambda artifact: None

    @classmethod
    def of_project(
        cls,
        spark: SparkSession,
        inputs: TableProvider,
        project: MetricProject,
        folder: str,
        period: ReportingPeriod,
        limits: GateLimits = DEFAULT_LIMITS,
        registry: DataFrame | None = None,
    ) -> "DailyRun":
        """Create a run from a project's configuration. ``registry``, if given, overrides the project's registry."""
        registry = project.registry(spark) if registry is None else registry
        project_args = (
            project.catalog,
            project.limits(limits),
            project.golden,
            project.checks,
            project.models,
        )
        return cls(spark, inputs, registry, folder, period, *project_args)

    @property
    def warehouse(self) -> TableFolder:
        return TableFolder(self.spark, f"{self.folder}/warehouse")

    @property
    def evidence(self) -> EvidenceFolder:
        return EvidenceFolder(self.spark, f"{self.folder}/evidence")

    def run(self) -> list[StageResult]:
        """Run the stages in order and return results for all four.

        An interrupted run resumes after its last completed stage. A run that already succeeded or failed restarts
        from the beginning, since the inputs may have been corrected in the meantime.
        """
        results = self.finished_stages()
        if len(results) == len(STAGES) or not _all_succeeded(results):
            results = []
        for stage in STAGES[len(results) :]:
            results.append(
                self.run_stage(stage)
                if _all_succeeded(results)
                else StageResult(stage, "skipped")
            )
        return results

    def run_stage(self, stage: str) -> StageResult:
        """Run one stage on its upstream outputs, after archiving previous results of this and downstream stages."""
        stage_index = STAGES.index(stage)
        upstream_results = self.finished_stages()[:stage_index]
        if len(upstream_results) < stage_index or not _all_succeeded(upstream_results):
            raise StageNotReady(
                f"{stage} can only run after {STAGES[stage_index - 1]} has succeeded in {self.folder}"
            )

        self._record(upstream_results)
        self._withdraw(STAGES[stage_index:])
        stage_fn = {
            "build": self._build,
            "test": self._test,
            "certify": self._certify,
            "pack": self._pack,
        }[stage]
        item_count, failure_count = self._with_retries(stage, stage_fn)
        result = StageResult(
            stage, "failed" if failure_count else "success", item_count, failure_count
        )
        self._record([*upstream_results, result])
        return result

    def finished_stages(self) -> list[StageResult]:
        """Return the completed stage results recorded in the run folder for this period."""
        state = json.loads(
            Storage(self.spark).read_note(f"{self.folder}/stages.json") or "{}"
        )
        return (
            [StageResult(**stage) for stage in state["stages"]]
            if state.get("period") == self._dates()
            else []
        )

    def failed_stage(self) -> str | None:
        """Return the name of the stage that failed, if any."""
        return next(
            (
                result.stage
                for result in self.finished_stages()
                if result.status == "failed"
            ),
            None,
        )

    def complaints(self) -> list[str]:
        """Return a message for each check or metric that caused the run to fail."""
        match self.failed_stage():
            case "test":
                return describe_failed_checks(self.warehouse["check_report"])
            case "certify":
                return format_alert_lines(
                    TableFolder(self.spark, self.folder)["alerts"]
                )
        return []

    def _withdraw(self, stages: Sequence[str]) -> None:
        """Archive the stages' results. Evidence is moved first so that an interruption leaves no stale certificates."""
        storage = Storage(self.spark)
        archive = (
            f"{self.folder}/withdrawn/before-{self.period.as_of}-{uuid.uuid4().hex}"
        )
        if "certify" in stages:
            self.evidence.withdraw(f"{archive}/evidence")
        for path in (
            f"{self.folder}/{subpath}"
            for stage in stages
            for subpath in _STAGE_FINDING_PATHS.get(stage, ())
        ):
            if storage.exists(path):
                storage.move_into(path, archive)

    def _record(self, results: list[StageResult]) -> None:
        state = {
            "period": self._dates(),
            "stages": [result._asdict() for result in results],
        }
        Storage(self.spark).write_note(
            f"{self.folder}/stages.json", json.dumps(state, indent=2)
        )

    def _dates(self) -> dict[str, str]:
        return {name: day.isoformat() for name, day in vars(self.period).items()}

    def _with_retries(
        self, stage: str, stage_fn: Callable[[], tuple[int, int]]
    ) -> tuple[int, int]:
        """Call ``stage_fn``, retrying on exceptions.

        Failed checks, failed gates and definition errors are deterministic, so they are not retried.
        """
        for _ in range(self.retries):
            try:
                return stage_fn()
            except DefinitionError:
                raise
            except Exception:
                _log.warning(
                    "%s hit an error; retrying in %s s",
                    stage,
                    self.retry_delay_seconds,
                    exc_info=True,
                )
                time.sleep(self.retry_delay_seconds)
        return stage_fn()

    def _build(self) -> tuple[int, int]:
        build_args = self.period, self.limits, self.golden, self.own_models
        models = build(self.spark, self.inputs, self.warehouse.folder, *build_args)
        return models["cert_freshness"].selectExpr("sum(row_count)").first()[0], 0

    def _test(self) -> tuple[int, int]:
        report = check_warehouse(
            self.spark, self.inputs, self.warehouse.folder, self.checks, self.own_models
        )
        return _count_total_and_failed(report, "status != 'PASS'")

    def _certify(self) -> tuple[int, int]:
        certificates = certify_warehouse(
            StoredWarehouse(self.warehouse, self.inputs, self.own_models),
            self.registry,
            self.evidence,
            self.period.as_of,
            self.catalog,
            self.limits,
            self.on_evidence_stored,
        )
        TableFolder(self.spark, self.folder).write("alerts", alerts(certificates))
        return _count_total_and_failed(certificates, f"NOT {IS_CERTIFIED}")

    def _pack(self) -> tuple[int, int]:
        self.evidence.pack()
        return (
            self.evidence.manifest()
            .filter(f"startswith(file_name, '{CERTIFICATES}/')")
            .count(),
            0,
        )


def _all_succeeded(results: list[StageResult]) -> bool:
    return all(result.status == "success" for result in results)


def _count_total_and_failed(df: DataFrame, failure_condition: str) -> tuple[int, int]:
    return tuple(df.selectExpr("count(*)", f"count_if({failure_condition})").first())
