"""Formatting of Python values as Spark SQL literals, for use in expression strings."""

import re
from collections.abc import Iterable
from datetime import date
from decimal import Decimal

Value = str | bool | int | float | Decimal | date

_NEEDS_ESCAPE = re.compile(r"[^A-Za-z0-9 _.,:;()%-]")


def literal(value: Value) -> str:
    """Format ``value`` as a Spark SQL literal that round-trips exactly, escaping special characters."""
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\U{ord(match.group()):08X}", value)
            + "'"
        )
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def decimal_literal(number: float) -> str:
    """Format a float as an exact decimal literal, e.g. 0.15 rather than the nearest double."""
    return literal(Decimal(str(number)))


def literal_list(values: Iterable[Value]) -> str:
    """Format ``values`` as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)
