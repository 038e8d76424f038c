"""Helpers that prevent Catalyst from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression to block predicate pushdown without changing its value. Use in ``withColumn``.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per reference
    in the filter. It does not push the filter below a generator.
    """
    return explode(array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body or a nested lambda references it."""
    return aggregate(
        array(), value, lambda acc, _: acc, lambda bound_value: body(bound_value)
    )
