"""Database scans and log replacement: options and statements, with stand-ins for Spark's reader and the connection."""

import datetime as dt

import pytest

from cartonwise.sources.database import Database
from cartonwise.sources.tables import InputTables

DB = Database("jdbc:some://host", {"user": "u", "driver": "some.Driver"}, schema="dbo", tasks=4,
              first_day=dt.date(2025, 2, 16), last_day=dt.date(2025, 6, 16))


class Recorder:
    """Notes every call with its arguments and answers with itself."""

    def __init__(self, fails_at=None):
        self.calls, self.fails_at, self.columns = [], fails_at, ["sku", "weight", "run_date"]

    def __getattr__(self, name):
        def call(*args, **named):
            self.calls.append((name, args, named))
            if args and self.fails_at and self.fails_at in str(args[0]):
                raise RuntimeError("lost connection")
            return self
        return call

    def of(self, name):
        return [args[0] if args else named for n, args, named in self.calls if n == name]


class Reader(Recorder):
    read = property(lambda self: self)
    write = property(lambda self: self)
    sparkSession = None


def test_inputs_come_from_the_database_in_slices(spark):
    reader = Reader()
    inputs = InputTables(reader, "", database=DB).with_table("box_log", "given")
    assert inputs.fedex_invoices is reader and inputs.box_log == "given"
    assert reader.of("format") == ["jdbc"] and len(reader.of("load")) == 1
    options = reader.of("options")[0]
    assert options["dbtable"] == "dbo.fedex_invoices" and options["url"] == "jdbc:some://host" and options["user"] == "u"
    assert (options["partitionColumn"], options["lowerBound"], options["upperBound"], options["numPartitions"]) == (
        "invoice_date", "2025-02-16", "2025-06-16", "4")
    assert "partitionColumn" not in DB.scan_options("sku_catalog")


def test_a_run_date_is_replaced_in_one_transaction(spark, monkeypatch):
    rows, connection = Reader(), Recorder()
    monkeypatch.setattr(Database, "_connect", lambda self, _: connection)
    DB.replace_run_date(rows, "prediction_log", dt.date(2025, 6, 16))
    assert rows.of("mode") == ["overwrite"] and rows.of("options")[0]["dbtable"] == "dbo.prediction_log_staging"
    assert [c[0] for c in connection.calls] == ["setAutoCommit", "createStatement", "executeUpdate", "executeUpdate", "commit", "close"]
    assert connection.of("executeUpdate") == [
        "DELETE FROM dbo.prediction_log WHERE run_date = CAST('2025-06-16' AS DATE)",
        "INSERT INTO dbo.prediction_log (sku, weight, run_date) SELECT sku, weight, run_date FROM dbo.prediction_log_staging"]


def test_a_failed_replacement_is_not_committed(spark, monkeypatch):
    connection = Recorder(fails_at="INSERT")
    monkeypatch.setattr(Database, "_connect", lambda self, _: connection)
    with pytest.raises(RuntimeError):
        DB.replace_run_date(Reader(), "prediction_log", dt.date(2025, 6, 16))
    assert [c[0] for c in connection.calls][-1] == "close" and not connection.of("commit")
