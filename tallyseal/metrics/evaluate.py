"""Metric evaluation.

Each fact table is aggregated once, regardless of how many metrics and grains are requested. Ratios and time offsets
are then computed on the result, which has one row per period. Fact tables are never joined to each other.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, dayofmonth, expr, lag, lit, struct

from tallyseal.functions.exact import sum_decimals
from tallyseal.functions.periods import explode_periods, month_number, period_start
from tallyseal.metrics.definitions import (
    Catalog,
    DefinitionError,
    DerivedMetric,
    FactModel,
    Measure,
    RatioMetric,
    SimpleMetric,
)
from tallyseal.operators.combine import full_outer_join, union_by_name
from tallyseal.sources.tables import TableProvider

# A (metric name, grain) pair.
Request = tuple[str, str]

# Period values are rounded to this many decimal places before summing.
_TOTAL_DECIMALS = 10


def query_metrics(
    facts: TableProvider,
    catalog: Catalog,
    requests: Iterable[Request],
    exact: bool = False,
) -> DataFrame:
    """Return one row per request and period with ``metric``, ``grain``, ``metric_time`` and ``metric_value``.

    With ``exact``, simple metrics also include their measure's aggregate as the decimal ``exact_value``, which
    preserves precision that a double would lose on large sums such as byte totals.
    """
    requests = list(dict.fromkeys(requests))
    periods_df = _evaluate_by_period(facts, catalog, requests)

    def build_struct_sql(name: str, grain: str) -> str:
        metric = catalog.metric(name)
        exact_expr = (
            f"_measure_{metric.measure}"
            if exact and isinstance(metric, SimpleMetric)
            else "NULL"
        )
        return f"""struct(
            '{name}' AS metric,
            grain = '{grain}' AND _has_{name} AS answered,
            CAST(_value_{name} AS DOUBLE) AS metric_value,
            CAST({exact_expr} AS DECIMAL(38, 10)) AS exact_value)"""

    structs_sql = ", ".join(build_struct_sql(name, grain) for name, grain in requests)
    result_df = periods_df.selectExpr(
        "grain", "metric_time", f"inline(array({structs_sql}))"
    ).filter("answered")
    return result_df.select(
        "metric",
        "grain",
        "metric_time",
        "metric_value",
        *(["exact_value"] if exact else []),
    )


def metric_series(
    facts: TableProvider, catalog: Catalog, name: str, grain: str | None = None
) -> DataFrame:
    """Return a metric's time series: ``metric_time``, one column per input, and a column named after the metric."""
    metric = catalog.metric(name)
    periods_df = _evaluate_by_period(
        facts, catalog, [(name, grain or metric.grain)]
    ).filter(f"_has_{name}")
    return periods_df.selectExpr(
        "metric_time",
        *(source.alias for source in metric.inputs),
        f"_value_{name} AS {name}",
    )


def metric_totals(
    facts: TableProvider, catalog: Catalog, names: Sequence[str] | None = None
) -> DataFrame:
    """Sum each metric over all periods at its declared grain as ``semantic_value``, or null if it has no values."""
    metrics = [catalog.metric(name) for name in names or catalog.names]
    periods_df = _evaluate_by_period(
        facts, catalog, [(metric.name, metric.grain) for metric in metrics]
    )
    value_exprs = {
        m.name: f"if(grain = '{m.grain}' AND _has_{m.name}, _value_{m.name}, NULL)"
        for m in metrics
    }
    totals = [
        struct(
            expr(f"'{name}' AS metric"),
            sum_decimals(value_expr, _TOTAL_DECIMALS).alias("semantic_value"),
            expr(f"count({value_expr}) AS period_count"),
        )
        for name, value_expr in value_exprs.items()
    ]
    return periods_df.agg(array(*totals).alias("totals")).selectExpr("inline(totals)")


def select_entity_keys(facts: TableProvider, catalog: Catalog) -> DataFrame:
    """Return each fact row's declared keys: ``primary_key`` as a string and ``<entity>_key`` for each foreign key."""

    def select_keys(model: FactModel) -> DataFrame:
        key_exprs = [
            (
                f"CAST({entity.expr} AS STRING) AS primary_key"
                if entity.primary
                else f"{entity.expr} AS {entity.name}_key"
            )
            for entity in model.entities
        ]
        return facts[model.table].selectExpr(
            f"'{model.table}' AS fact_name", *key_exprs, f"{model.time} AS metric_time"
        )

    return union_by_name(select_keys(model) for model in catalog.models)


def _evaluate_by_period(
    facts: TableProvider, catalog: Catalog, requests: Sequence[Request]
) -> DataFrame:
    """Return one row per ``grain`` and ``metric_time``, with two columns per requested or upstream metric.

    ``_has_<metric>`` distinguishes a missing period from one where ``_value_<metric>`` is null.
    """
    if not requests:
        raise DefinitionError("no metric was asked for")
    for name, grain in requests:
        catalog.require_grain(name, grain)
    required_metrics = [
        (metric, grain)
        for name, grain in requests
        for metric in catalog.with_inputs(name)
    ]

    specs_by_model = defaultdict(list)
    for metric, grain in required_metrics:
        if isinstance(metric, SimpleMetric):
            model, measure = catalog.measure(metric.measure)
            specs_by_model[model].append((metric, measure, grain))
    periods_df = union_by_name(
        _aggregate(facts[model.table].filter(model.where), model, specs)
        for model, specs in specs_by_model.items()
    )

    derived_metrics = [
        metric
        for metric in dict(required_metrics)
        if not isinstance(metric, SimpleMetric)
    ]
    if derived_metrics and len(specs_by_model) > 1:
        periods_df = full_outer_join(
            [periods_df.repartition("grain")], ["grain", "metric_time"]
        )
    for metric in derived_metrics:
        periods_df = _add_derived_metric(periods_df, metric)
    return periods_df


def _aggregate(
    fact_df: DataFrame,
    model: FactModel,
    specs: Sequence[tuple[SimpleMetric, Measure, str]],
) -> DataFrame:
    """Aggregate a fact's requested measures at every requested grain. Distinct counts are recomputed per grain."""
    measures = {metric.name: measure for metric, measure, _ in specs}
    aggregates = {measure: measure.aggregate() for measure in measures.values()}
    grains = sorted({grain for _, _, grain in specs})
    if len(grains) == 1:
        with_periods_df = fact_df.withColumns(
            {
                "grain": lit(grains[0]),
                "metric_time": period_start(model.time, grains[0]),
            }
        )
    else:
        if entity_counts := [
            m
            for m in aggregates
            if (m.agg, m.expr) == ("count_distinct", model.one_row_per)
        ]:
            fact_df, first_occurrence_count = _mark_first_occurrences(fact_df, model)
            aggregates |= dict.fromkeys(entity_counts, first_occurrence_count)
        with_periods_df = fact_df.select("*", explode_periods(model.time, grains))

    agg_columns = [
        aggregate.alias(f"_measure_{measure.name}")
        for measure, aggregate in aggregates.items()
    ]
    value_exprs = [
        f"{_scale_measure_sql(measure)} AS _value_{name}"
        for name, measure in measures.items()
    ]
    presence_exprs = [f"true AS _has_{name}" for name in measures]
    return (
        with_periods_df.groupBy("grain", "metric_time")
        .agg(*agg_columns)
        .selectExpr("*", *value_exprs, *presence_exprs)
    )


def _mark_first_occurrences(
    fact_df: DataFrame, model: FactModel
) -> tuple[DataFrame, Column]:
    """Count distinct entities by counting each entity's first row in the period.

    ``count(DISTINCT ...)`` would shuffle the fact once per grain. Sorting each entity's few rows once reduces every
    grain to a plain count. Returns the fact with a ``_previous`` helper column, and the count expression.
    """
    entity_window = Window.partitionBy(model.one_row_per).orderBy(model.time)
    previous = lag(expr(f"struct({model.time} AS day)")).over(entity_window)
    is_first = "_previous IS NULL OR nvl2(_previous.day, _previous.day < metric_time, metric_time IS NOT NULL)"
    return fact_df.withColumn("_previous", previous), expr(
        f"count(if({is_first}, {model.one_row_per}, NULL))"
    )


def _scale_measure_sql(measure: Measure) -> str:
    """Return SQL that scales a measure's aggregate to its unit. Plain counts stay integers; the rest become doubles."""
    if measure.is_count:
        return f"_measure_{measure.name}"
    return f"CAST(_measure_{measure.name} AS DOUBLE) / {measure.unit!r}D"


def _add_derived_metric(
    periods_df: DataFrame, metric: DerivedMetric | RatioMetric
) -> DataFrame:
    """Add a derived or ratio metric. Lagged inputs match an exact month, so a missing month yields null."""
    month_window = Window.partitionBy("grain", dayofmonth("metric_time")).orderBy(
        month_number("metric_time")
    )
    input_columns = {}
    for source in metric.inputs:
        value = col(f"_value_{source.metric}")
        offset = source.months_back
        input_columns[source.alias] = (
            F.max(value).over(month_window.rangeBetween(-offset, -offset))
            if offset
            else value
        )

    base_inputs = [
        source for source in metric.inputs if not source.months_back
    ] or metric.inputs
    has_base_input = " OR ".join(f"_has_{source.metric}" for source in base_inputs)
    is_present = f"metric_time IS NOT NULL AND ({has_base_input})"
    return periods_df.withColumns(input_columns).selectExpr(
        "*",
        f"if({is_present}, {metric.expr}, NULL) AS _value_{metric.name}",
        f"{is_present} AS _has_{metric.name}",
    )
