"""Text helpers: blank tests and reading numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_blank(col: Column) -> Column:
    """NULL, empty, or spaces only (trailing spaces are ignored, as in SQL string comparison)."""
    return col.isNull() | (F.rtrim(col) == "")


def not_blank(col: Column) -> Column:
    return col.isNotNull() & (F.rtrim(col) != "")


def to_number(col: Column) -> Column:
    """Text read as a double after trimming spaces; anything that is not a number is NULL."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))
