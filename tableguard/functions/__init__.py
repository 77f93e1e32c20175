"""Column expressions that supplement Spark's built-in functions. All of them run in the JVM."""

from tableguard.functions.arrays import last_where, let
from tableguard.functions.logic import any_null, any_of, first_match, is_true
from tableguard.functions.quoting import identifier, literals
from tableguard.functions.values import (
    cents,
    concat_message,
    floor_div,
    too_long,
    too_wide,
)

__all__ = [
    "any_null",
    "any_of",
    "cents",
    "concat_message",
    "first_match",
    "floor_div",
    "identifier",
    "is_true",
    "last_where",
    "let",
    "literals",
    "too_long",
    "too_wide",
]
