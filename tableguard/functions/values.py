"""Column expressions for precision and length checks, exact arithmetic and message formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, concat_ws, length, lit, pmod


def too_wide(column: str, digits: int) -> Column:
    """Check whether a number has more than ``digits`` integer digits; null for null input.

    Uses a comparison instead of a cast, so an overflow cannot fail the job.
    """
    bound = 10**digits
    return (col(column) >= bound) | (col(column) <= -bound)


def too_long(column: str, max_length: int) -> Column:
    """Check whether an untrimmed string exceeds ``max_length`` code points; null for null input."""
    return length(column) > max_length


def cents(amount: Column) -> Column:
    """Convert an amount with two decimal places to an exact integer number of cents."""
    return (amount * 100).cast("bigint")


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Floor-divide by a positive divisor without using floating-point arithmetic."""
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def concat_message(*parts: Column | str) -> Column:
    """Concatenate strings and columns of any type into a message, treating nulls as empty."""
    return concat_ws("", *(lit(part).cast("string") for part in parts))
