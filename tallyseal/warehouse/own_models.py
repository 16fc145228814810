"""Custom warehouse models, each defined by a single SQL query."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyseal.errors import DefinitionError
from tallyseal.operators.sql_query import SqlQuery


@dataclass(frozen=True)
class CustomModel:
    """A query over the inputs, the built tables and earlier models, ``materialized`` as a ``view`` or a ``table``.

    A model with a ``dated_by`` column is treated as a fact and gets a row in the freshness table. Its lag threshold
    is ``max_lag_days``, which defaults to the threshold for daily usage.
    """

    name: str
    query: SqlQuery
    materialized: str = "view"
    dated_by: str | None = None
    max_lag_days: int | None = None

    def __post_init__(self) -> None:
        validate_identifier("model", self.name)
        if self.materialized not in ("view", "table"):
            raise DefinitionError(
                f"model {self.name}: {self.materialized!r} is neither view nor table"
            )
        if self.max_lag_days is not None and not self.dated_by:
            raise DefinitionError(
                f"model {self.name}: a lag needs the column that the model is dated_by"
            )

    @property
    def is_table(self) -> bool:
        return self.materialized == "table"


def validate_identifier(kind: str, name: str) -> None:
    """Validate the format of a name, which is used as both an unquoted SQL identifier and a folder name."""
    if not re.fullmatch("[a-z][a-z0-9_]*", name):
        raise DefinitionError(
            f"{kind} {name!r} must be named with lower-case letters, digits and underscores"
        )


def validate_custom_models(
    spark: SparkSession,
    models: Sequence[CustomModel],
    taken: Collection[str],
    built_last: Collection[str],
) -> None:
    """Raise ``DefinitionError`` if a model's name is already in use or it depends on a relation not built before it."""
    names = [model.name for model in models]
    for index, model in enumerate(models):
        if model.name in taken or model.name in names[:index]:
            raise DefinitionError(
                f"model {model.name}: there already is a table or view of that name"
            )
        if forward_refs := {*names[index:], *built_last}.intersection(
            model.query.relations(spark)
        ):
            raise DefinitionError(
                f"model {model.name} reads {', '.join(sorted(forward_refs))}, which is built after it"
            )
