"""Strict parsing of individual CSV lines.

Spark's ``from_csv`` requires one column order for all rows and silently repairs malformed quoting. Column order
varies between deliveries, and malformed lines must be quarantined, so lines are split with SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spendlens.functions.literals import literal_list

# Field values treated as null.
NULL_MARKERS = ("", "NA", "N/A", "None", "null", "NULL", "NaN", "nan")

# One RFC 4180 field. Possessive quantifiers avoid backtracking and stack growth on very long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_NUMBER_PATTERNS = {"int": r"\A-?[0-9]++\z", "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z"}


def split_line(line: str) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed."""
    return expr(rf"""CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
            WHEN concat(',', {line}) RLIKE r'\A(?:,(?:{_FIELD_PATTERN}))++\z' THEN transform(
                regexp_extract_all(concat(',', {line}), r',({_FIELD_PATTERN})', 1),
                field -> if(
                    startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field
                )
            )
        END""")


def cast_field(field: str, data_type: str) -> Column:
    """Cast a field to ``string``, ``int`` or ``double``. Null markers, invalid values and overflows become null."""
    if data_type == "string":
        return expr(
            f"CASE WHEN {field} NOT IN ({literal_list(NULL_MARKERS)}) THEN {field} END"
        )
    cast_expr = f"try_cast({field} AS {data_type})"
    is_finite = f"abs(double({cast_expr})) < double('Infinity')"
    return expr(
        f"CASE WHEN {field} RLIKE r'{_NUMBER_PATTERNS[data_type]}' AND {is_finite} THEN {cast_expr} END"
    )
