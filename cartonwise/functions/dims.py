"""Dimension text such as '12x10x4' and box orientation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartonwise.functions.text import to_number


def dimension_parts(col: Column) -> Column:
    """'HxLxW' text split on the first two 'x' or 'X': an array of at most three texts.

    The third part keeps everything after the second separator, so a fourth number or a trailing
    note makes the width unreadable (NULL) rather than silently dropped.
    """
    return F.split(col, "[xX]", 3)


def part_numbers(parts: Column) -> list[Column]:
    """The three parts of a ``dimension_parts`` array read as doubles (missing or text: NULL)."""
    return [to_number(F.try_element_at(parts, F.lit(i))) for i in (1, 2, 3)]


def split_dimensions(col: Column) -> list[Column]:
    """Split 'HxLxW' text into three doubles in text order (see ``dimension_parts``).

    When the text feeds several columns, add ``dimension_parts`` as a column first and use
    ``part_numbers`` on it, so the split runs once per row.
    """
    return part_numbers(dimension_parts(col))


def sorted_triple(a: Column, b: Column, c: Column) -> list[Column]:
    """Largest, middle and smallest of three values (removes box orientation)."""
    arr = F.sort_array(F.array(a, b, c), asc=False)
    return [arr[0], arr[1], arr[2]]
