"""Normalisation of free text to a controlled vocabulary."""

import string
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

from spendlens.functions.literals import literal, literal_list

# The lookbehind keeps matching linear on long runs of internal whitespace.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lookup_value(key_expr: str, mapping: Mapping[str, str]) -> Column:
    """Look up ``key_expr`` in ``mapping``, returning null if the key is missing."""
    return expr(
        f"try_element_at(map({literal_list(chain.from_iterable(mapping.items()))}), {key_expr})"
    )


def normalise(text: str, aliases: Mapping[str, str], default: str) -> Column:
    """Map ``text`` to its canonical value or ``default``, ignoring ASCII case and surrounding Unicode whitespace."""
    trimmed = f"regexp_replace({text}, r'{_TRIM_PATTERN}', '')"
    lowercased = (
        f"translate({trimmed}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    mapping = {alias.translate(_ASCII_LOWER): value for alias, value in aliases.items()}
    return coalesce(lookup_value(lowercased, mapping), expr(literal(default)))
