"""Render Python values and column names as Spark SQL literals and identifiers."""

import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Render ``value`` as a full-precision double literal, or a typed null for None."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def literal(value: str | bool | int | float | list | None) -> str:
    """Render a Python value as a literal of the corresponding SQL type."""
    if value is None:
        return "NULL"
    if isinstance(value, list):
        return array(map(literal, value))
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, int):
        return f"({value}L)"
    return double(value)


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given SQL expressions."""
    return f"array({', '.join(expressions)})"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate that tests the expression against the given values."""
    return f"{expression} IN ({', '.join(map(literal, values))})"
