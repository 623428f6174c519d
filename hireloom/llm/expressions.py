"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if array lambdas reuse it."""
    return F.transform(F.array(value), body)[0]


def indices(count: Column, step: Column | int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array. Unlike ``sequence``, it never descends."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array()
    )


def total(numbers: Column | str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
