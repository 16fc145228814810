"""Classes for declaring fact models, measures and metrics. Every ``expr`` is Spark SQL."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyseal.errors import DefinitionError
from tallyseal.functions.exact import sum_decimals, sum_money, sum_whole
from tallyseal.functions.periods import GRAINS

# Supported measure aggregations. Each is deterministic regardless of row order.
_AGGREGATIONS = {
    "count": lambda expr: F.expr(f"count({expr})"),
    "count_distinct": lambda expr: F.expr(f"count(DISTINCT {expr})"),
    "sum": lambda expr: sum_decimals(expr, places=10),
    "sum_whole": sum_whole,
    "sum_money": sum_money,
}

# Valid rollup grains for each fact grain. Weeks do not align with month boundaries.
_ROLLUPS = {"day": GRAINS, "week": ("week",), "month": ("month",)}


@dataclass(frozen=True)
class Measure:
    """An aggregate over a fact table. Division by ``unit`` happens after aggregation to keep the sum exact."""

    name: str
    agg: str
    expr: str
    unit: float = 1

    def __post_init__(self) -> None:
        if self.agg not in _AGGREGATIONS:
            raise DefinitionError(
                f"measure {self.name}: {self.agg!r} is not one of {', '.join(_AGGREGATIONS)}"
            )

    @property
    def is_count(self) -> bool:
        return self.agg in ("count", "count_distinct") and self.unit == 1

    def aggregate(self) -> Column:
        return _AGGREGATIONS[self.agg](self.expr)


@dataclass(frozen=True)
class Entity:
    """A fact table key: the primary key if ``primary``, otherwise a foreign key to a dimension."""

    name: str
    expr: str
    primary: bool = False


@dataclass(frozen=True)
class FactModel:
    """A fact table with its time dimension, finest supported grain and measures.

    ``one_row_per`` optionally names a column that is unique within each period.
    Measures include only rows that match the ``where`` filter.
    """

    table: str
    time: str
    grain: str
    measures: tuple[Measure, ...]
    entities: tuple[Entity, ...] = ()
    one_row_per: str | None = None
    where: str = "true"


@dataclass(frozen=True)
class MetricInput:
    """An input to a derived metric, referenced by ``alias`` and lagged by ``months_back`` months."""

    metric: str
    alias: str
    months_back: int = 0

    def __post_init__(self) -> None:
        if self.alias.lower() in ("grain", "metric_time") or self.alias.startswith("_"):
            raise DefinitionError(f"the alias {self.alias} is reserved")


@dataclass(frozen=True)
class SimpleMetric:
    """A metric backed by one measure. For all metric types, ``grain`` is the grain used for certification totals."""

    name: str
    measure: str
    grain: str = "month"
    description: str = ""
    inputs = ()


@dataclass(frozen=True)
class DerivedMetric:
    """An expression over aliased input metrics, evaluated for each non-null period present in an unlagged input."""

    name: str
    expr: str
    inputs: tuple[MetricInput, ...]
    grain: str = "month"
    description: str = ""


@dataclass(frozen=True)
class RatioMetric:
    """A ratio of two metrics, possibly from different facts. Null if either is missing or the denominator is 0."""

    name: str
    numerator: str
    denominator: str
    grain: str = "month"
    description: str = ""

    @property
    def inputs(self) -> tuple[MetricInput, ...]:
        return MetricInput(self.numerator, self.numerator), MetricInput(
            self.denominator, self.denominator
        )

    @property
    def expr(self) -> str:
        return f"try_divide({self.numerator}, {self.denominator})"


Metric = SimpleMetric | DerivedMetric | RatioMetric


def _require_distinct_names(kind: str, names: Iterable[str]) -> None:
    """Validate that names are unique ASCII identifiers, ignoring case because they become Spark column names."""
    for name, count in Counter(name.lower() for name in names).items():
        if count > 1:
            raise DefinitionError(f"{kind} {name} is defined more than once")
        if not (name.isascii() and name.isidentifier()):
            raise DefinitionError(
                f"{kind} {name!r} must be named with letters, digits and underscores"
            )


@dataclass(frozen=True)
class Catalog:
    """A validated, immutable set of models and metrics. Overrides return a new catalog."""

    models: tuple[FactModel, ...]
    metrics: tuple[Metric, ...]

    def __post_init__(self) -> None:
        _require_distinct_names("metric", self.names)
        _require_distinct_names(
            "measure",
            (measure.name for model in self.models for measure in model.measures),
        )
        try:
            TopologicalSorter(
                {m.name: [source.metric for source in m.inputs] for m in self.metrics}
            ).prepare()
        except CycleError as error:
            raise DefinitionError(
                f"metrics depend on each other: {' -> '.join(error.args[1])}"
            ) from None
        for metric in self.metrics:
            _require_distinct_names(
                "alias", (source.alias for source in set(metric.inputs))
            )
            self.require_grain(metric.name, metric.grain)

    @property
    def names(self) -> list[str]:
        return [metric.name for metric in self.metrics]

    @property
    def counts(self) -> list[str]:
        """Names of the count metrics, which must reconcile exactly."""
        simple_metrics = (
            metric for metric in self.metrics if isinstance(metric, SimpleMetric)
        )
        return [
            metric.name
            for metric in simple_metrics
            if self.measure(metric.measure)[1].is_count
        ]

    def metric(self, name: str) -> Metric:
        for metric in self.metrics:
            if metric.name == name:
                return metric
        raise DefinitionError(f"unknown metric {name!r}")

    def measure(self, name: str) -> tuple[FactModel, Measure]:
        """Look up a measure by name and return ``(model, measure)``."""
        for model in self.models:
            for measure in model.measures:
                if measure.name == name:
                    return model, measure
        raise DefinitionError(f"unknown measure {name!r}")

    def with_inputs(self, name: str) -> list[Metric]:
        """Return a metric's transitive inputs in dependency order, followed by the metric itself."""
        metric = self.metric(name)
        upstream = (
            dependency
            for source in metric.inputs
            for dependency in self.with_inputs(source.metric)
        )
        return [*dict.fromkeys(upstream), metric]

    def dependents(self, measure: str) -> list[Metric]:
        """Return the metrics that depend on ``measure``, directly or transitively."""
        self.measure(measure)
        direct_dependents = {
            m
            for m in self.metrics
            if isinstance(m, SimpleMetric) and m.measure == measure
        }
        return [
            metric
            for metric in self.metrics
            if direct_dependents.intersection(self.with_inputs(metric.name))
        ]

    def override(self, measure: str, **changes: str) -> "Catalog":
        """Return a copy of the catalog with one measure's ``expr`` or ``agg`` replaced."""
        model, original = self.measure(measure)
        measures = tuple(
            replace(m, **changes) if m is original else m for m in model.measures
        )
        return replace(
            self,
            models=tuple(
                replace(m, measures=measures) if m is model else m for m in self.models
            ),
        )

    def require_grain(self, name: str, grain: str) -> None:
        """Raise ``DefinitionError`` if the metric cannot be evaluated at ``grain``."""
        if grain not in GRAINS:
            raise DefinitionError(f"unknown grain {grain!r}")
        for metric in self.with_inputs(name):
            if grain == "week" and any(source.months_back for source in metric.inputs):
                raise DefinitionError(
                    f"{name} looks back whole months, which weeks do not line up with"
                )
            if isinstance(metric, SimpleMetric):
                model, _ = self.measure(metric.measure)
                if grain not in _ROLLUPS[model.grain]:
                    raise DefinitionError(
                        f"{name} cannot be had by {grain}: {model.table} is kept by {model.grain}"
                    )
