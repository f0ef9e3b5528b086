"""Publishing: versions, empty reruns, smaller reruns, exact text, and the main weekly job as a whole."""

import datetime as dt
import os

from cartonwise import jobs
from cartonwise.plans.sinks import append_prediction_log, export_chunks, read_snapshot, write_snapshot
from cartonwise.sources.csv import CSV_OPTIONS

SCHEMA = "sku string, uom string, weight double"


def rows_of(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=str)


def test_earlier_versions_stay_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_snapshot(spark, path) is None
    first = write_snapshot(spark.range(3), path)
    write_snapshot(spark.range(5), path)
    assert first.count() == 3 and read_snapshot(spark, path).count() == 5


def test_an_empty_rerun_clears_its_date(spark, tmp_path):
    path, day = str(tmp_path / "log"), dt.date(2025, 6, 16)
    rows = spark.createDataFrame([("A", "EA", 1.0)], SCHEMA)
    append_prediction_log(rows, path, dt.date(2025, 6, 9))
    append_prediction_log(rows, path, day)
    append_prediction_log(rows.limit(0), path, day)
    assert rows_of(spark.read.parquet(path), "sku", "run_date") == [("A", dt.date(2025, 6, 9))]


def test_a_smaller_export_leaves_only_its_files_under_dynamic_overwrite(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows = [(f"S{i}", " each ", float(i)) for i in range(11)]
        for n in (11, 5):
            export_chunks(spark.createDataFrame(rows[:n], SCHEMA), str(tmp_path), dt.date(2025, 6, 16), max_rows=4).collect()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert sorted(f for f in os.listdir(tmp_path / "20250616") if f.endswith(".csv")) == ["20250616_upload_1.csv", "20250616_upload_2.csv"]
    assert rows_of(spark.read.schema(SCHEMA).options(**CSV_OPTIONS).csv(f"{tmp_path}/20250616/*.csv")) == sorted(rows[:5], key=str)


def test_an_export_without_rows_leaves_no_files(spark, tmp_path):
    rows, day = spark.createDataFrame([("A", "EA", 1.0)], SCHEMA), dt.date(2025, 6, 16)
    assert export_chunks(rows.limit(0), str(tmp_path), day).count() == 0 and not os.listdir(tmp_path)
    export_chunks(rows, str(tmp_path), day)
    assert export_chunks(rows.limit(0), str(tmp_path), day).count() == 0
    assert not [f for f in os.listdir(tmp_path / "20250616") if "csv" in f and f[0] not in "._"]


def test_reloaded_predictions_equal_the_published_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    back = jobs.published_csv_reload(spark, folder)
    assert rows_of(back) == rows_of(jobs.prediction_table(spark, folder), *back.columns)
