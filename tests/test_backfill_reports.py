"""Backtest, coverage, dated extracts and the rebuilt report logs."""

import datetime as dt

from cartonwise import jobs
from cartonwise.operators.backtest import prediction_error
from cartonwise.operators.reports import parcel_coverage
from cartonwise.plans.sinks import write_dated_extract


def test_error_counts_complete_later_parcels_of_predicted_products(spark):
    measures = "weight double, height double, length double, width double"
    predicted = spark.createDataFrame([("A", "ea", 2.0, 6.0, 4.0, 2.0), ("B", "ea", 1.0, 1.0, 1.0, 1.0)], f"sku string, uom string, {measures}")
    later = spark.createDataFrame(
        [("A", "ea", 3.0, 2.0, 8.0, 4.0), ("A", "ea", 3.0, 2.0, 8.0, 4.0), ("A", "ea", 2.0, 6.0, 4.0, 5.0),
         ("A", "ea", 0.0, 6.0, 4.0, 2.0), ("A", "ea", 2.0, None, 4.0, 2.0), ("A", "EA", 9.0, 9.0, 9.0, 9.0), ("C", "ea", 1.0, 1.0, 1.0, 1.0)],
        predicted.schema)
    [row] = prediction_error(predicted, later).collect()
    assert (row.sku, row.uom, row.n) == ("A", "ea", 3)
    assert [round(row[f"{m}_error"], 9) for m in ("weight", "height", "length", "width")] == [round(x, 9) for x in (2 / 3, 4 / 3, 1 / 3, 2 / 3)]


def test_coverage_counts_distinct_parcels_and_lists_carriers_without_any(spark):
    parcels = spark.createDataFrame(
        [("ups", "1"), ("ups", "1"), ("ups", "2"), ("ups", "3"), ("fedex", "1"), ("fedex", " "), ("usps", None), ("usps", "")], "carrier string, tracking string")
    table = lambda *t: spark.createDataFrame([(x,) for x in t], "tracking string")
    got = parcel_coverage(parcels, table("1", "2", "1", " ", "9"), table("1", "", None), table("1"))
    assert sorted(map(tuple, got.collect())) == [("fedex", 1, 1, 1, 1), ("ups", 3, 2, 1, 1), ("usps", 0, 0, 0, 0)]


def test_an_extract_replaces_only_its_own_date(spark, tmp_path):
    rows = spark.createDataFrame([(' a, "b" ', 1.5), (None, None)], "sku string, weight double")
    first, second = dt.date(2025, 6, 9), dt.date(2025, 6, 16)
    assert write_dated_extract(rows.limit(0), str(tmp_path), "x", first, keep_empty=False) is None
    old = write_dated_extract(rows, str(tmp_path), "x", first)
    write_dated_extract(rows, str(tmp_path), "x", second)
    assert write_dated_extract(rows.limit(0), str(tmp_path), "x", second, keep_empty=False).count() == 0
    assert sorted(map(tuple, old.collect()), key=str) == [(' a, "b" ', 1.5, "x_2025-06-09.csv"), (None, None, "x_2025-06-09.csv")]


def test_extract_equals_the_history_of_its_product(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = jobs.dated_sku_extract(spark, folder)
    expected = jobs.sku_history_report(spark, folder).filter("sku = 'HX-10000A'").select(*got.columns[:-1])
    assert sorted(map(str, got.drop("file_name").collect())) == sorted(map(str, expected.collect())) != []
