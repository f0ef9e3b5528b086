"""Scans of the raw input tables.

Each input is read by name from a folder of Parquet tables (``<folder>/<name>.parquet``) or from a
database. Scans are lazy: projections and literal date filters written downstream reach the
Parquet reader as ``ReadSchema`` / ``PushedFilters``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cartonwise.schemas import INPUT_SCHEMAS
from cartonwise.sources.database import Database

# The raw inputs of the weekly jobs.
INPUT_TABLES = (
    "box_log",
    "fedex_invoices",
    "ups_invoices",
    "usps_monthly",
    "usps_weekly",
    "shipping_lines",
    "sku_catalog",
    "sales_facts",
    "usps_report_files",
)


@dataclass
class InputTables:
    """The raw inputs of one run, from a folder of Parquet tables or a database, under declared schemas.

    ``overrides`` replaces a table by a DataFrame, e.g. the weekly postage feed extended with
    freshly loaded report files.
    """

    spark: SparkSession
    folder: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    database: Database | None = None
    _scans: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._scans:
            self._scans[name] = self._scan(name)
        return self._scans[name]

    def _scan(self, name: str) -> DataFrame:
        if self.database is not None:
            return self.database.read(self.spark, name)
        reader = self.spark.read
        if name in INPUT_SCHEMAS:
            reader = reader.schema(INPUT_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def with_table(self, name: str, df: DataFrame) -> "InputTables":
        return InputTables(self.spark, self.folder, {**self.overrides, name: df}, self.database)

    box_log = property(lambda self: self.table("box_log"))
    fedex_invoices = property(lambda self: self.table("fedex_invoices"))
    ups_invoices = property(lambda self: self.table("ups_invoices"))
    usps_monthly = property(lambda self: self.table("usps_monthly"))
    usps_weekly = property(lambda self: self.table("usps_weekly"))
    shipping_lines = property(lambda self: self.table("shipping_lines"))
    sku_catalog = property(lambda self: self.table("sku_catalog"))
    sales_facts = property(lambda self: self.table("sales_facts"))
    usps_report_files = property(lambda self: self.table("usps_report_files"))
