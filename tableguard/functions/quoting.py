"""Quoting helpers for expressions built as SQL strings.

Each Column API call makes several round trips to the JVM, while a SQL string needs only one. This
matters for the few large expressions that jobs build repeatedly.
"""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)
