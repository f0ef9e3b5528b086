"""Dates held as text, ISO weeks and report period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
US_DATETIME = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"


def parse_text_date(col: Column) -> Column:
    """'YYYY-MM-DD' or 'M/D/YYYY' text as a date; any other text, or an impossible date, is NULL."""
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd")).when(
        col.rlike(US_DATE), F.try_to_date(col, "M/d/yyyy")
    )


def parse_text_timestamp(col: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or 'M/D/YYYY H:MM' text as a zoneless timestamp, else NULL."""
    as_iso = F.regexp_replace(col, r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{2})$", "$3-$1-$2 $4:00")
    return F.when(col.rlike(ISO_DATETIME), col.try_cast("timestamp_ntz")).when(
        col.rlike(US_DATETIME), as_iso.try_cast("timestamp_ntz")
    )


def iso_week(col: Column) -> Column:
    """ISO 8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(col).cast("int")


def iso_year(col: Column) -> Column:
    """The ISO 8601 week-numbering year, so week 1 of 2026 can fall in December 2025."""
    return F.extract(F.lit("YEAROFWEEK"), col).cast("int")


def ordinal_day_label(col: Column) -> Column:
    """'May 26th', 'June 1st': full month name, day without zero padding and its ordinal suffix."""
    day = F.dayofmonth(col)
    suffix = (
        F.when((day % 100).between(11, 13), F.lit("th"))
        .when(day % 10 == 1, F.lit("st"))
        .when(day % 10 == 2, F.lit("nd"))
        .when(day % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(F.date_format(col, "MMMM"), F.lit(" "), day.cast("string"), suffix)
