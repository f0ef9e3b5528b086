"""Reading the raw tables from a database, and replacing one run date of a log table in it.

Scans are split by date, so that several tasks read one table; the jobs' date windows and column choices
reach the database as part of its query. A log is written to a staging table first, by all tasks, and then
takes the place of the run date's earlier rows in one transaction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from cartonwise.config import DEFAULT_AS_OF, add_months
from cartonwise.schemas import INPUT_SCHEMAS

# The typed date or time that splits each large table; the others are read by one task unless told otherwise.
SPLIT_COLUMNS = {
    "fedex_invoices": "invoice_date", "ups_invoices": "invoice_date", "usps_monthly": "postmark_ts",
    "usps_weekly": "postmark_ts", "shipping_lines": "order_date", "sales_facts": "order_ts",
}


@dataclass(frozen=True)
class Database:
    """A database that Spark reaches with JDBC.

    ``options`` holds the driver class, user, password and the like. ``schema`` goes before table names.
    ``first_day`` and ``last_day`` only say how rows are split between tasks; rows outside are read too.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict)
    schema: str = ""
    tasks: int = 16
    first_day: dt.date = add_months(DEFAULT_AS_OF, -4)
    last_day: dt.date = DEFAULT_AS_OF
    split_columns: Mapping[str, str] = field(default_factory=lambda: SPLIT_COLUMNS)

    def name(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def connection_options(self, table: str) -> dict[str, str]:
        return {**self.options, "url": self.url, "dbtable": self.name(table)}

    def scan_options(self, table: str) -> dict[str, str]:
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.connection_options(table)}
        if table in self.split_columns:
            options |= {"partitionColumn": self.split_columns[table], "numPartitions": str(self.tasks),
                        "lowerBound": self.first_day.isoformat(), "upperBound": self.last_day.isoformat()}
        return options

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Scan a table; a raw input comes in its declared types, whatever the database calls them."""
        rows = spark.read.format("jdbc").options(**self.scan_options(table)).load()
        if table not in INPUT_SCHEMAS:
            return rows
        # A cast to the type that a column has already is dropped from the plan, so filters still reach the database.
        return rows.select(*(F.col(c.name).cast(c.dataType).alias(c.name) for c in _parse_datatype_string(INPUT_SCHEMAS[table])))

    def replace_run_date(self, rows: DataFrame, table: str, run_date: dt.date) -> None:
        """Put ``rows``, stamped with ``run_date``, in place of that date's rows of ``table``.

        The table must exist. A run that stops before the end leaves the log as it was, and can be repeated.
        """
        staging = f"{table}_staging"
        stamped = rows.withColumn("run_date", F.lit(run_date))
        stamped.write.format("jdbc").mode("overwrite").options(**self.connection_options(staging), truncate="true").save()
        connection = self._connect(rows.sparkSession)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for sql in self.replacement(table, staging, stamped.columns, run_date):
                statement.executeUpdate(sql)
            connection.commit()
        finally:
            connection.close()  # without a commit, nothing has changed

    def replacement(self, table: str, staging: str, columns: list[str], run_date: dt.date) -> list[str]:
        names = ", ".join(columns)
        return [
            f"DELETE FROM {self.name(table)} WHERE run_date = CAST('{run_date.isoformat()}' AS DATE)",
            f"INSERT INTO {self.name(table)} ({names}) SELECT {names} FROM {self.name(staging)}",
        ]

    def _connect(self, spark: SparkSession):
        jvm = spark._jvm
        if "driver" in self.options:
            jvm.java.lang.Class.forName(self.options["driver"], True, jvm.java.lang.Thread.currentThread().getContextClassLoader())
        properties = jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)
