"""Column expressions shared by the operators. All are native Spark expressions (no Python UDFs)."""

from cartonwise.functions.text import is_blank, not_blank, to_number
from cartonwise.functions.rounding import round_half_even
from cartonwise.functions.dims import split_dimensions, sorted_triple
from cartonwise.functions.uom import normalize_uom
from cartonwise.functions.dates import parse_text_date, parse_text_timestamp, iso_week, iso_year, ordinal_day_label

__all__ = [
    "is_blank",
    "not_blank",
    "to_number",
    "round_half_even",
    "split_dimensions",
    "sorted_triple",
    "normalize_uom",
    "parse_text_date",
    "parse_text_timestamp",
    "iso_week",
    "iso_year",
    "ordinal_day_label",
]
