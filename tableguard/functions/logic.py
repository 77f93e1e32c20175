"""Boolean expression helpers for SQL's three-valued logic."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, when


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false, so it is safe to store or negate."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the named columns is null."""
    return any_of(isnull(name) for name in columns)


def first_match(*branches: tuple[Column, object], default: object = None) -> Column:
    """Build a CASE WHEN from ``(condition, value)`` pairs. Null conditions do not match."""
    case_expr = when(*branches[0])
    for condition, value in branches[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr if default is None else case_expr.otherwise(default)
