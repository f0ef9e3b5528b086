"""Rounding that matches binary floating-point 'half to even' of the scaled value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round x to ``digits`` places as rint(x * 10^d) / 10^d.

    Spark's ``round`` rounds half up on the decimal representation and ``bround`` works on the
    shortest decimal text of the double; both differ from rounding the scaled binary value.
    Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
