"""Column expressions for parsing numbers out of text, all JVM-side.

Text inputs are validated with regular expressions before any cast, so a bad
token becomes a quarantined line instead of a failed job or a silent null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z, as $ also matches before a final line break or carriage return.
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Words, NaN, inf and commas do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A non-negative integer, optionally with a plus sign.
INDEX_PATTERN = r"^\+?[0-9]+\z"
# Runs of spaces or tabs separate fields.
FIELD_SEPARATOR = r"[ \t]+"
# A whole line of an integer id followed by decimal numbers (possessive, so
# a bad token fails in linear time).
NUMBER_LINE_PATTERN = (
    r"^\+?[0-9]++(?:[ \t]++[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)*+\z"
)

_INF = float("inf")


def strip_blanks(col: Column, carriage_returns: bool = True) -> Column:
    """Remove leading and trailing spaces and tabs (and carriage returns)."""
    chars = r"[ \t\r]" if carriage_returns else r"[ \t]"
    return F.regexp_replace(col, rf"^{chars}+|{chars}+\z", "")


def split_fields(col: Column) -> Column:
    """Split an already stripped line on runs of spaces or tabs."""
    return F.split(col, FIELD_SEPARATOR)


def is_finite(col: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(_INF))


def parse_number(token: Column) -> Column:
    """The token as a finite double, or null when it is not a finite decimal."""
    value = F.when(token.rlike(NUMBER_PATTERN), token.try_cast("double"))
    return F.when(is_finite(value), value)


def parse_index(token: Column) -> Column:
    """The token as a non-negative bigint, or null when it is not one."""
    return F.when(token.rlike(INDEX_PATTERN), token.try_cast("bigint"))
