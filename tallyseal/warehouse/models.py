"""Lookup of warehouse tables by name, either as lazy DataFrames over the inputs or as materialized by a build."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyseal.errors import DefinitionError
from tallyseal.golden.series import golden_series
from tallyseal.operators.combine import union_by_name
from tallyseal.settings import (
    DEFAULT_LIMITS,
    DEFAULT_PERIOD,
    GateLimits,
    ReportingPeriod,
)
from tallyseal.sources.schemas import FEEDS, REVENUE_FACT, SCHEMAS, USAGE_FACT
from tallyseal.sources.tables import TableFolder, TableProvider
from tallyseal.warehouse import dimensions, facts, staging
from tallyseal.warehouse.freshness import compute_fact_freshness
from tallyseal.warehouse.own_models import CustomModel, validate_custom_models

# Computes ``metric``, ``grain_date`` and ``reference_value`` from the inputs and the other models.
GoldenValuesBuilder = Callable[["Models"], DataFrame]

# These tables depend on all facts, including custom ones, so they are built last.
FACT_DERIVED_TABLES = ("ref_metric_values", "cert_freshness")


@dataclass
class Models:
    """Resolves ``models[name]`` to a built-in model, a custom model from ``own``, or an input table."""

    spark: SparkSession
    inputs: TableProvider
    period: ReportingPeriod
    limits: GateLimits = DEFAULT_LIMITS
    golden: GoldenValuesBuilder = golden_series
    own: Sequence[CustomModel] = ()
    _known: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self) -> None:
        validate_custom_models(
            self.spark,
            self.own,
            taken={*SCHEMAS, *VIEWS},
            built_last=FACT_DERIVED_TABLES,
        )

    def __contains__(self, name: str) -> bool:
        return _is_declared(name, self.own)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._known:
            self._known[name] = self._derived(name)
        return self._known[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        """Override a model with ``rows``. Downstream models that have not been resolved yet also use the override."""
        self._known[name] = rows

    def store(self, name: str, folder: TableFolder) -> None:
        """Materialize a model in the folder and use the stored copy for subsequent lookups."""
        folder.write(name, self[name])
        self[name] = folder[name]

    def register_views(self) -> None:
        """Register the staging and intermediate models as temporary views for ``spark.sql``."""
        for name in VIEWS:
            self[name].createOrReplaceTempView(name)

    def _derived(self, name: str) -> DataFrame:
        if model := _find_custom_model(name, self.own):
            return model.query.over(self.spark, self)
        builder = VIEWS.get(name) or TABLES.get(name)
        return builder(self) if builder else self.inputs[name]


@dataclass(frozen=True)
class StoredWarehouse:
    """Reads a built warehouse from a folder. Tables are read from storage, and views are derived from them.

    Without ``inputs``, the raw feeds and the views that depend on them are unavailable.
    """

    folder: TableFolder
    inputs: TableProvider | None = None
    own: Sequence[CustomModel] = ()
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __contains__(self, name: str) -> bool:
        return _is_declared(name, self.own)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        if (model := _find_custom_model(name, self.own)) and not model.is_table:
            return model.query.over(self.folder.spark, self)
        if builder := _FACT_DERIVED_VIEWS.get(name) or VIEWS.get(name):
            return builder(self)
        if name not in FEEDS:
            return self.folder[name]
        if self.inputs is None:
            raise DefinitionError(
                f"{name} is no part of the warehouse; make a table of the view that reads it"
            )
        return self.inputs[name]


def create_models(
    spark: SparkSession, input_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> Models:
    """Create the models over a folder of input tables."""
    return Models(spark, TableFolder(spark, input_dir), period)


def create_models_without_refunds(
    spark: SparkSession, input_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> Models:
    """Create models whose facts do not read the refunds table, for jobs that only count rows and users."""
    models = create_models(spark, input_dir, period)
    models[REVENUE_FACT] = facts.build_gross_revenue_fact(models["subscriptions"])
    return models


def _find_custom_model(
    name: str, custom_models: Sequence[CustomModel]
) -> CustomModel | None:
    return next((model for model in custom_models if model.name == name), None)


def _is_declared(name: str, custom_models: Sequence[CustomModel]) -> bool:
    return (
        name in (*FEEDS, *VIEWS, *TABLES)
        or _find_custom_model(name, custom_models) is not None
    )


def _build_freshness_report(models: Models) -> DataFrame:
    as_of = models.period.as_of
    default_max_lag = models.limits.daily_lag_days

    def compute_custom_freshness(fact: CustomModel) -> DataFrame:
        max_lag = default_max_lag if fact.max_lag_days is None else fact.max_lag_days
        return compute_fact_freshness(
            models, as_of, max_lag, {fact.name: fact.dated_by}
        )

    return union_by_name(
        [
            compute_fact_freshness(models, as_of, default_max_lag),
            *(
                compute_custom_freshness(model)
                for model in models.own
                if model.dated_by
            ),
        ]
    )


# Models that are never materialized as tables.
VIEWS: dict[str, Callable[[TableProvider], DataFrame]] = {
    "stg_users": lambda m: staging.stage_users(m["users"]),
    "stg_usage_events": lambda m: staging.stage_usage_events(m["usage_events"]),
    "stg_subscriptions": lambda m: staging.stage_subscriptions(m["subscriptions"]),
    "stg_refunds": lambda m: staging.stage_refunds(m["refunds"]),
    "int_user_daily_activity": lambda m: facts.aggregate_user_daily_activity(
        m["usage_events"]
    ),
    "int_subscription_months": lambda m: facts.build_subscription_months(
        m["subscriptions"], m["refunds"]
    ),
}

# Intermediate models have the same rows as the facts, so read them from the stored facts to avoid recomputation.
_FACT_DERIVED_VIEWS: dict[str, Callable[[TableProvider], DataFrame]] = {
    "int_user_daily_activity": lambda m: m[USAGE_FACT].withColumnRenamed(
        "date_day", "event_date"
    ),
    "int_subscription_months": lambda m: m[REVENUE_FACT].withColumnRenamed(
        "month_start", "period_month"
    ),
}

# Models that a build materializes as tables.
TABLES: dict[str, Callable[[Models], DataFrame]] = {
    USAGE_FACT: lambda m: facts.usage_fact(m["usage_events"]),
    REVENUE_FACT: lambda m: facts.build_revenue_fact(m["subscriptions"], m["refunds"]),
    "dim_user": lambda m: dimensions.build_user_dimension(m["users"]),
    "dim_plan": lambda m: dimensions.build_plan_dimension(m.spark),
    "dim_date": lambda m: dimensions.build_date_dimension(m.spark, m.period),
    "time_spine": lambda m: dimensions.time_spine(m.spark, m.period),
    "ref_metric_values": lambda m: m.golden(m),
    "cert_freshness": _build_freshness_report,
}
