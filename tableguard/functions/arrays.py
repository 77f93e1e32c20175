"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, transform, try_element_at


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines column expressions into the lambda of a higher-order function, so ``value`` would
    otherwise be re-evaluated for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def last_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    """Return the last array element that satisfies ``condition``, or null if none does."""
    return try_element_at(F.filter(items, condition), lit(-1))
