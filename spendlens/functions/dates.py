"""Parsing and formatting of business dates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Match exactly yyyy-M-d, from year 0001. A cast alone would also accept "2026" or " 2026-1-1T".
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: str) -> Column:
    """Parse ``text`` as a ``yyyy-M-d`` date, returning null if it is malformed or not a valid date."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({text} AS date) END"
    )


def format_month(date_expr: str) -> Column:
    """Format a date as ``yyyy-MM``, independently of the session time zone."""
    return expr(f"substring(string({date_expr}), 1, 7)")
