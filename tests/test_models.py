"""Density clustering, revenue forecast and weight model on small rows built here or on the tables."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from cartonwise import jobs
from cartonwise.operators import clustering, forecast, weight_model
from cartonwise.plans.weekly import WeeklyPlan
from cartonwise.sources.tables import InputTables


def boxes(spark, rows):
    return spark.createDataFrame(
        [("A", "EA", float(h), float(l), float(w), float(wt)) for h, l, w, wt in rows],
        "sku string, uom string, height double, length double, width double, weight double",
    )


def test_densest_cluster_wins_and_noise_is_ignored(spark):
    dense = [(10, 8, 4, 1.0), (10.5, 8, 4, 1.2), (11, 8.5, 4, 1.1), (10, 9, 4.5, 1.3), (11.2, 8.2, 4.2, 1.0)]
    sparse = [(20, 10, 5, 3.0), (21, 10, 5, 3.2)]
    outlier = [(40, 30, 20, 9.0)]
    got = clustering.box_cluster_prediction(boxes(spark, dense + sparse + outlier), eps=1.0, min_points=3).collect()
    assert len(got) == 1
    r = got[0]
    assert r.n == 5
    assert (r.height, r.length, r.width) == (11.0, 9.0, 4.0)
    assert r.weight == 1.12


def test_group_without_dense_cells_falls_back_to_all_parcels(spark):
    got = clustering.box_cluster_prediction(boxes(spark, [(10, 8, 4, 1.0), (30, 20, 10, 2.0)]), eps=1.0, min_points=3).collect()
    assert len(got) == 1 and got[0].cluster == "noise" and got[0].n == 2


def test_forecast_extends_a_straight_line(spark):
    monthly = spark.createDataFrame(
        [("2025-01", "A", "EA", Decimal("100")), ("2025-02", "A", "EA", Decimal("110")), ("2025-03", "A", "EA", Decimal("120")),
         ("2025-03", "B", "EA", Decimal("50"))],
        "month string, sku string, uom_norm string, total_sales decimal(28,2)",
    )
    got = {r.sku: r for r in forecast.monthly_sales_forecast(monthly).collect()}
    assert got["A"].forecast_month == "2025-04" and got["A"].forecast == 130.0
    assert got["B"].forecast == 50.0


def test_weight_model_beats_a_constant_on_held_out_parcels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    latest = WeeklyPlan(InputTables(spark, folder)).latest
    err = {r.has_mode: r for r in weight_model.holdout_error(latest).collect()}[True]
    measured = weight_model.zero_to_null(latest).filter(F.col("weight").isNotNull())
    mean = measured.agg(F.avg("weight")).first()[0]
    constant_mae = measured.agg(F.avg(F.abs(F.col("weight") - F.lit(mean)))).first()[0]
    assert err.n > 0
    assert err.model_error < err.mode_error < constant_mae
    filled = jobs.weight_model_imputation(spark, folder)
    assert filled.filter(F.col("weight").isNull()).count() == 0


def test_a_long_chain_of_boxes_is_one_cluster(spark):
    """80 neighbouring cells of three parcels each hang together."""
    boxes = spark.range(240).selectExpr("'A' as sku", "'EA' as uom", "id % 80 + 0.5D as height", "1.5D as length", "1.5D as width", "2D as weight")
    (got,) = clustering.box_cluster_prediction(boxes).collect()
    assert got.n == 240 and got.height == 80
