"""Published CSV tables: written with a header, read back under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV settings that make a table survive a round trip: NULL is written as the marker \N (as SQL dump
# formats do) and an empty string as a quoted empty field "", so the two stay distinct; quotes are
# escaped by doubling, fields may span lines, and outer spaces are part of the text.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as one CSV data set with a header row.

    Doubles are written through their shortest round-trip text, so they read back bit for bit.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Load a published CSV that has a header, under a declared schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
