"""General helpers for building expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def constant(value: list | tuple | dict, ddl: str) -> Column:
    """Build a typed array, map or struct literal.

    Unlike ``lit``, the number of JVM calls does not grow with the size of the value.
    """
    return F.from_json(F.lit(json.dumps(value)), ddl)


def with_pushdown_barrier(expression: Column) -> Column:
    """Block predicate pushdown past an expensive expression so that filters don't recompute it.

    The value is unchanged. Use it only as a top-level column in ``select`` or ``withColumn``.
    """
    return F.explode(F.array(expression))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, preserving input order."""
    return F.array_compact(
        F.array(*[F.when(cond, label) for label, cond in conditions.items()])
    )
