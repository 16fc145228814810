"""User-defined models, checks and metrics, loaded from a project directory::

    models.toml           [[model]] tables, in build order
    models/<model>.sql    each model's query
    checks/<check>.sql    queries that return violations
    metrics.toml          [[model]], [[metric]] and [[check]] tables
    golden/<metric>.sql   each metric's independent reference query: a date and a value per period
    registry.csv          each metric's owner and certification settings

All files are optional; a project without metrics uses the built-in ones. Project checks run alongside the built-in
checks unless ``metrics.toml`` starts with ``standard_checks = false``. TOML keys map to the fields of the corresponding
class. Queries are plain Spark SQL and reference input tables and models by name.
"""

import csv
import re
import tomllib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyseal.golden.series import golden_series
from tallyseal.metrics.definitions import (
    Catalog,
    DefinitionError,
    DerivedMetric,
    Entity,
    FactModel,
    MetricInput,
    Measure,
    RatioMetric,
    SimpleMetric,
)
from tallyseal.metrics.saas import SAAS_CATALOG
from tallyseal.operators.combine import union_by_name
from tallyseal.operators.sql_query import SqlQuery
from tallyseal.quality.checks import Check, NotNull, Predicate, Relationship, Unique
from tallyseal.quality.query_checks import QueryCheck
from tallyseal.quality.suite import WAREHOUSE_CHECKS
from tallyseal.settings import DEFAULT_LIMITS, GateLimits
from tallyseal.sources.schemas import SCHEMAS
from tallyseal.sources.tables import create_empty_df, create_literal_df
from tallyseal.warehouse.models import Models
from tallyseal.warehouse.own_models import CustomModel

_METRIC_TYPES = {"simple": SimpleMetric, "ratio": RatioMetric, "derived": DerivedMetric}
_CHECK_TYPES = {
    "not_null": NotNull,
    "unique": Unique,
    "relationship": Relationship,
    "predicate": Predicate,
}
_LIST_ITEM_TYPES = {"measures": Measure, "entities": Entity, "inputs": MetricInput}
_REGISTRY_COLUMNS = (
    "metric",
    "owner",
    "grain",
    "kind",
    "definition_file",
    "source_name",
)

# Golden queries may also reference tables with {table_name} placeholders.
_BRACED_NAME = re.compile(r"(?<=[\s,(])\{([a-z]\w*)\}")


@dataclass(frozen=True)
class MetricProject:
    """A project's definitions, defaulting to the built-in ones. Golden queries are independent of the catalog."""

    catalog: Catalog = SAAS_CATALOG
    golden_queries: Mapping[str, SqlQuery] | None = None
    registry_rows: tuple[Mapping[str, str], ...] = ()
    checks: tuple[Check | QueryCheck, ...] = WAREHOUSE_CHECKS
    models: tuple[CustomModel, ...] = ()

    @classmethod
    def load(cls, project_dir: str | Path) -> "MetricProject":
        """Load a project from a directory on the submitting machine. Executors do not need access to it."""
        project_dir, project = Path(project_dir), cls()
        if not project_dir.is_dir():
            raise FileNotFoundError(f"there is no folder {project_dir}")

        with _read_declarations(project_dir / "models.toml") as config:
            model_specs = (
                (spec, project_dir / "models" / f"{spec['name']}.sql")
                for spec in config.get("model", ())
            )
            models = tuple(
                CustomModel(query=SqlQuery.read(path), **spec)
                for spec, path in model_specs
            )
        with _read_declarations(project_dir / "metrics.toml") as config:
            checks = project.checks if config.get("standard_checks", True) else ()
            checks += tuple(
                _instantiate_from_toml(_CHECK_TYPES[spec.pop("type")], spec)
                for spec in config.get("check", ())
            )
            if "metric" in config:
                fact_models = tuple(
                    _instantiate_from_toml(FactModel, spec) for spec in config["model"]
                )
                metrics = tuple(
                    _instantiate_from_toml(_METRIC_TYPES[spec.pop("type")], spec)
                    for spec in config["metric"]
                )
                project = cls(
                    Catalog(fact_models, metrics), _load_golden_queries(project_dir)
                )
        checks += tuple(
            QueryCheck(path.stem, SqlQuery.read(path))
            for path in sorted(project_dir.glob("checks/*.sql"))
        )
        return replace(
            project,
            registry_rows=_read_csv_records(project_dir / "registry.csv"),
            checks=checks,
            models=models,
        )

    def registry(self, spark: SparkSession) -> DataFrame:
        """Return the metric registry. A metric built on a project fact uses it as the default freshness source."""
        if not self.registry_rows:
            raise DefinitionError(
                "no metric is registered: name a registry, or a project that has one"
            )
        resolved_rows = (
            {**row, "source_name": row.get("source_name") or self._own_fact(row)}
            for row in self.registry_rows
        )
        rows = [
            [row.get(name) or None for name in _REGISTRY_COLUMNS]
            for row in resolved_rows
        ]
        return create_literal_df(
            spark, rows, ", ".join(f"{name} string" for name in _REGISTRY_COLUMNS)
        )

    def limits(self, limits: GateLimits = DEFAULT_LIMITS) -> GateLimits:
        """Merge each project model's ``max_lag_days`` into ``limits``. Existing entries take precedence."""
        max_lag_by_model = {
            model.name: model.max_lag_days
            for model in self.models
            if model.max_lag_days is not None
        }
        return replace(
            limits, lag_days_by_source={**max_lag_by_model, **limits.lag_days_by_source}
        )

    def golden(self, tables: Models) -> DataFrame:
        """Return ``metric``, ``grain_date`` and ``reference_value`` for all golden queries."""
        if self.golden_queries is None:
            return golden_series(tables)

        def build_series(metric: str, query: SqlQuery) -> DataFrame:
            result_df = query.over(tables.spark, tables)
            if len(result_df.columns) != 2:
                raise DefinitionError(f"{query.origin} must return a date and a value")
            columns = lit(metric), col("day").cast("date"), col("value").cast("double")
            return (
                result_df.toDF("day", "value").select(*columns).toDF(*empty_df.columns)
            )

        empty_df = create_empty_df(tables.spark, SCHEMAS["ref_metric_values"])
        return union_by_name(
            [empty_df, *(build_series(*item) for item in self.golden_queries.items())]
        )

    def _own_fact(self, registry_row: Mapping[str, str]) -> str | None:
        """Return the name of the first project-defined fact table that the metric depends on, if any."""
        if registry_row.get("metric") not in self.catalog.names:
            return None
        simple_metrics = (
            m
            for m in self.catalog.with_inputs(registry_row["metric"])
            if isinstance(m, SimpleMetric)
        )
        fact_tables = {
            self.catalog.measure(metric.measure)[0].table for metric in simple_metrics
        }
        return next(
            (
                model.name
                for model in self.models
                if model.dated_by and model.name in fact_tables
            ),
            None,
        )


@contextmanager
def _read_declarations(path: Path) -> Iterator[dict]:
    """Yield the parsed TOML, or ``{}`` if absent. Syntax and field errors raise ``DefinitionError`` with the path."""
    try:
        yield tomllib.loads(path.read_text("utf-8")) if path.exists() else {}
    except (KeyError, TypeError, tomllib.TOMLDecodeError) as error:
        raise DefinitionError(f"{path}: {error!r}") from error


def _load_golden_queries(project_dir: Path) -> dict[str, SqlQuery]:
    sql_by_path = {
        path: path.read_text("utf-8")
        for path in sorted(project_dir.glob("golden/*.sql"))
    }
    return {
        path.stem: SqlQuery(_BRACED_NAME.sub(r"\1", sql), str(path))
        for path, sql in sql_by_path.items()
    }


def _read_csv_records(path: Path) -> tuple[dict[str, str], ...]:
    if not path.exists():
        return ()
    with open(path, newline="", encoding="utf-8") as file:
        return tuple(csv.DictReader(file))


def _instantiate_from_toml(target_class: type, fields: Mapping[str, object]):
    """Instantiate ``target_class`` from a TOML table, recursively converting nested arrays of tables."""
    nested_fields = {
        name: tuple(
            _instantiate_from_toml(_LIST_ITEM_TYPES[name], item)
            for item in fields[name]
        )
        for name in _LIST_ITEM_TYPES
        if name in fields
    }
    return target_class(**{**fields, **nested_fields})
