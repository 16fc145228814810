"""Metric views: an alternative definition format in which each measure is a complete aggregate expression."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyseal.functions.periods import explode_periods
from tallyseal.sources.schemas import REVENUE_FACT, USAGE_FACT
from tallyseal.sources.tables import TableProvider


@dataclass(frozen=True)
class MetricView:
    """A source table with named dimensions and named aggregates, all in Spark SQL."""

    name: str
    source: str
    dimensions: Mapping[str, str]
    measures: Mapping[str, str]

    def query(
        self, tables: TableProvider, by: Iterable[str] | None = None
    ) -> DataFrame:
        """Aggregate every measure by the dimensions in ``by``, defaulting to all dimensions."""
        group_columns = [
            expr(self.dimensions[name]).alias(name)
            for name in (self.dimensions if by is None else by)
        ]
        return tables[self.source].groupBy(*group_columns).agg(*self._aggregates())

    def over_time(
        self, tables: TableProvider, dimension: str, grains: Iterable[str]
    ) -> DataFrame:
        """Aggregate every measure by ``grain`` and ``metric_time``, recomputing at each grain of a date dimension."""
        with_periods_df = tables[self.source].select(
            "*", explode_periods(self.dimensions[dimension], grains)
        )
        return with_periods_df.groupBy("grain", "metric_time").agg(*self._aggregates())

    def _aggregates(self) -> list[Column]:
        return [
            expr(aggregate).alias(name) for name, aggregate in self.measures.items()
        ]


ACTIVE_USERS_VIEW = MetricView(
    name="active_users",
    source=USAGE_FACT,
    dimensions={"activity_day": "date_day"},
    measures={
        "active_users": "count(DISTINCT user_id)",
        "storage_gb_active": "CAST(sum(CAST(storage_bytes_day AS DECIMAL(20, 0))) AS DOUBLE) / 1e9",
    },
)

NET_MRR_VIEW = MetricView(
    name="net_mrr",
    source=REVENUE_FACT,
    dimensions={"revenue_month": "month_start"},
    measures={"net_mrr": "CAST(sum(CAST(net_amount AS DECIMAL(28, 2))) AS DOUBLE)"},
)

SAAS_VIEWS = (ACTIVE_USERS_VIEW, NET_MRR_VIEW)
