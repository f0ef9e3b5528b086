import datetime as dt

from pyspark.sql import functions as F

from cartonwise.functions.dates import parse_text_timestamp
from cartonwise.functions import normalize_uom, ordinal_day_label, parse_text_date, round_half_even, split_dimensions


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_uom_rules(spark):
    raw = [" each ", "ACE-123", "Case_12", "CASE 6", "case24", "Case of 4", "Pack of 3", "PACK_2", "PA_5",
           "PK/10", "BOX/4", "EACH_1", "CASE_X", "PACK 6", None, "\tEA\t"]
    want = ["EA", "EA", "CS_12", "CS_6", "CS_24", "CS_4", "PK_3", "PK_2", "PK_5", "PK_10", "BOX_4", "EACH_1",
            "CASE_X", "PK 6", None, "EA"]
    assert one_col(spark, raw, normalize_uom) == want


def test_rows_without_a_unit_are_dropped_without_its_rules(spark):
    """Dropping them early must not apply the patterns to every row once more."""
    units = spark.range(3).selectExpr("CASE WHEN id > 0 THEN 'Case ' || id END AS unit")
    named = units.withColumn("code", normalize_uom(F.col("unit"))).filter(F.col("code").isNotNull()).select("unit")
    assert "regexp" not in named._jdf.queryExecution().optimizedPlan().toString()
    assert named.count() == 2


def test_dimension_text(spark):
    df = spark.createDataFrame([(t,) for t in ["12x10x4", "12 X 10 X 4", "12x10", "N/A", "", "3.5x2x1x9", "4x5x6 box"]], "t string")
    rows = df.select(*split_dimensions(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [
        (12.0, 10.0, 4.0), (12.0, 10.0, 4.0), (12.0, 10.0, None), (None, None, None), (None, None, None),
        (3.5, 2.0, None), (4.0, 5.0, None),
    ]


def test_round_half_even_on_binary_value(spark):
    assert one_col(spark, [10.5, 11.5, -0.4], lambda c: round_half_even(c, 0), "double") == [10.0, 12.0, 0.0]
    assert one_col(spark, [1.015, 1.225], lambda c: round_half_even(c, 2), "double") == [1.01, 1.23]


def test_text_dates(spark):
    got = one_col(spark, ["2025-03-04", "3/4/2025", "n/a", "", None, "2025-02-30", "12/31/2024 "], parse_text_date)
    assert got == [dt.date(2025, 3, 4), dt.date(2025, 3, 4), None, None, None, None, None]


def test_period_label(spark):
    got = one_col(spark, [dt.date(2025, 5, 26), dt.date(2025, 6, 1), dt.date(2025, 6, 12), dt.date(2025, 6, 23)],
                  ordinal_day_label, "date")
    assert got == ["May 26th", "June 1st", "June 12th", "June 23rd"]


def test_text_times_do_not_depend_on_the_session_zone(spark):
    """02:30 on the night clocks go forward exists in a feed without a zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = spark.createDataFrame([("2025-03-09 02:30:00",), ("3/9/2025 2:30",), ("13/45/2025 2:30",), ("n/a",)], "t string")
        got = [str(r[0]) for r in texts.select(parse_text_timestamp(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2025-03-09 02:30:00", "2025-03-09 02:30:00", "None", "None"]
