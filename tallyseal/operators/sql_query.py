"""Run user-supplied Spark SQL against DataFrames bound to the table names it references."""

import re
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyseal.errors import DefinitionError
from tallyseal.sources.tables import TableProvider

_TRAILING_SEMICOLON = re.compile(r";(\s|--.*)*\Z")
_RELATION = re.compile(r"UnresolvedRelation \[(\w+)\]")


class KnownTables(TableProvider, Protocol):
    """A table provider that supports membership tests by table name."""

    def __contains__(self, name: str, /) -> bool: ...


@dataclass(frozen=True)
class SqlQuery:
    """A single SQL query. ``origin`` identifies its source in error messages."""

    text: str
    origin: str = "query"

    @classmethod
    def read(cls, path: Path) -> "SqlQuery":
        return cls(path.read_text("utf-8"), str(path))

    def relations(self, spark: SparkSession) -> list[str]:
        """Return the unqualified table names that Spark's parser finds in the query, in lowercase."""
        try:
            plan = (
                spark._jsparkSession.sessionState()
                .sqlParser()
                .parsePlan(self._as_subquery())
            )
        except AnalysisException as error:
            raise self._refused(error) from error
        return sorted({name.lower() for name in _RELATION.findall(plan.treeString())})

    def over(self, spark: SparkSession, tables: KnownTables) -> DataFrame:
        """Run the query against ``tables``, falling back to the session catalog for any other table names.

        Tables are bound as CTEs scoped to this query, so runs with different inputs can share a session without
        affecting its existing views.
        """
        bound_tables = {
            name: tables[name] for name in self.relations(spark) if name in tables
        }
        sql = self._as_subquery()
        if bound_tables:
            ctes = ", ".join(
                f"{name} AS (SELECT * FROM {{table_{name}}})" for name in bound_tables
            )
            sql = f"WITH {ctes} " + sql.replace("{", "{{").replace("}", "}}")
        try:
            return spark.sql(
                sql, **{f"table_{name}": df for name, df in bound_tables.items()}
            )
        except AnalysisException as error:
            raise self._refused(error) from error

    def _as_subquery(self) -> str:
        """Wrap the SQL in a subquery so that statements with side effects fail with a syntax error."""
        return f"SELECT * FROM ({_TRAILING_SEMICOLON.sub('', self.text)}\n)"

    def _refused(self, error: AnalysisException) -> DefinitionError:
        return DefinitionError(f"{self.origin}: {str(error).strip().splitlines()[0]}")
