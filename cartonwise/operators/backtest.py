"""Backtest: how far predictions from earlier parcels lie from the parcels shipped after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.operators.cleaning import sort_dimensions

MEASURES = ["weight", "height", "length", "width"]


def prediction_error(predictions: DataFrame, later: DataFrame) -> DataFrame:
    """Mean absolute error of each (sku, uom) prediction over the later parcels with all measures.

    Parcels with a missing or zero measure do not count. Equal parcels are counted before the join,
    so a product that ships the same box every day joins as a few rows.
    """
    complete = F.lit(True)
    for m in MEASURES:
        complete = complete & F.coalesce(F.col(m) != 0, F.lit(False))
    counted = (
        sort_dimensions(later.filter(complete), [("height", "length", "width")])
        .groupBy("sku", "uom", *[F.col(m).alias(f"later_{m}") for m in MEASURES])
        .agg(F.count("*").alias("_parcels"))
    )
    n = F.sum("_parcels")
    return predictions.select("sku", "uom", *MEASURES).join(counted, ["sku", "uom"]).groupBy("sku", "uom", *MEASURES).agg(
        n.alias("n"),
        *[(F.sum(F.abs(F.col(m) - F.col(f"later_{m}")) * F.col("_parcels")) / n).alias(f"{m}_error") for m in MEASURES],
    )
