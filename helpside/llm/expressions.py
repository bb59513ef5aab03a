"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, call_function, lit, sequence, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    # Aggregating an empty array passes the initial value to the finish function without a copy.
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array if ``start >= stop``."""
    return when(start < stop, sequence(start, stop - 1)).otherwise(array())


def int_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact beyond 2**53."""
    return call_function("div", dividend, lit(divisor))
