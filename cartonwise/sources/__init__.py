"""Readers for the raw inputs: Parquet/JDBC tables, postage workbooks and published CSV files."""

from cartonwise.sources.database import Database
from cartonwise.sources.tables import InputTables, INPUT_TABLES
from cartonwise.sources.csv import read_csv_table, write_csv_table

__all__ = ["Database", "InputTables", "INPUT_TABLES", "read_csv_table", "write_csv_table"]
