"""Round trips and reruns of the publishing steps, on small rows built here."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cartonwise.plans.sinks import append_prediction_log, export_chunks
from cartonwise.sources.csv import read_csv_table, write_csv_table

SCHEMA = "sku string, note string, weight double, n bigint, flag boolean"


def test_csv_round_trip_is_exact(spark):
    rows = [("A", "", 0.1 + 0.2, 1, True), ("B", None, 1e-300, None, None),
            ("C", 'has, comma and "quotes"', -0.0, 3, False), ("D", "line\nbreak", 12345.678901234567, 4, True)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv_table(df, path)
    back = sorted(tuple(r) for r in read_csv_table(spark, path, SCHEMA).collect())
    assert back == sorted(rows)


def test_export_chunks_balanced_and_rerun_replaces(spark):
    df = spark.range(0, 11).select(F.format_string("S%03d", "id").alias("sku"), F.lit("EA").alias("uom"),
                                    F.col("id").cast("double").alias("weight"))
    out = tempfile.mkdtemp(prefix="chunks-")
    day = dt.date(2025, 6, 16)
    for _ in range(2):
        rows = export_chunks(df, out, day, max_rows=4).collect()
    sizes = sorted(((r.chunk, r.file_name) for r in rows))
    counts = {}
    for c, _ in sizes:
        counts[c] = counts.get(c, 0) + 1
    assert counts == {1: 4, 2: 4, 3: 3}
    files = sorted(f for f in os.listdir(f"{out}/20250616") if f.endswith(".csv"))
    assert files == ["20250616_upload_1.csv", "20250616_upload_2.csv", "20250616_upload_3.csv"]
    back = spark.read.option("header", "true").csv(f"{out}/20250616/*.csv")
    assert back.count() == 11 and set(back.columns) == {"sku", "uom", "weight"}


def test_prediction_log_replaces_only_its_run_date(spark):
    path = tempfile.mkdtemp(prefix="log-") + "/log"
    a = spark.createDataFrame([("A", "EA", 1.0)], "sku string, uom string, weight double")
    b = spark.createDataFrame([("B", "EA", 2.0), ("C", "EA", 3.0)], "sku string, uom string, weight double")
    append_prediction_log(a, path, dt.date(2025, 6, 9))
    append_prediction_log(b, path, dt.date(2025, 6, 16))
    append_prediction_log(b, path, dt.date(2025, 6, 16))
    got = sorted((r.sku, r.run_date) for r in spark.read.parquet(path).collect())
    assert got == [("A", dt.date(2025, 6, 9)), ("B", dt.date(2025, 6, 16)), ("C", dt.date(2025, 6, 16))]
