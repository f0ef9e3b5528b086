"""Catalog drift: this week's base-unit predictions beside the values now in the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonwise.functions.dates import iso_week, iso_year
from cartonwise.functions.rounding import round_half_even
from cartonwise.functions.text import to_number

MEASURES = ["weight", "height", "length", "width"]


def _ratio(value, base):
    return F.when(base != 0, round_half_even((value - base) / base, 2))


def catalog_drift(upload: DataFrame, catalog: DataFrame, run_date: dt.date | Column) -> DataFrame:
    """Join each upload row to every catalog row with the same sku and uom (exactly).

    Catalog rows with a NULL width are dropped before their text is read as numbers; an empty
    width is kept and reads as NULL. Changes are relative to the catalog value, 2 places,
    NULL when the catalog value is 0 or missing. ``run_date`` can be a column of ``upload``.
    """
    cat = catalog.filter(F.col("catalog_width").isNotNull()).select(
        "sku",
        "uom",
        F.col("uom_qty").alias("catalog_uom_qty"),
        *[to_number(F.col(f"catalog_{m}")).alias(f"catalog_{m}") for m in MEASURES],
    )
    joined = upload.join(cat, ["sku", "uom"], "inner")
    dim_sum = F.col("height") + F.col("length") + F.col("width")
    cat_sum = F.col("catalog_height") + F.col("catalog_length") + F.col("catalog_width")
    run = F.lit(run_date)  # a column stays as it is
    return joined.select(
        "sku", "uom", "uom_qty", *MEASURES,
        "catalog_uom_qty", *[f"catalog_{m}" for m in MEASURES],
        run.alias("run_date"),
        iso_week(run).alias("iso_week"),
        iso_year(run).alias("iso_year"),
        dim_sum.alias("dim_sum"),
        cat_sum.alias("catalog_dim_sum"),
    ).withColumns(
        {
            "weight_change": _ratio(F.col("weight"), F.col("catalog_weight")),
            "dims_change": _ratio(F.col("dim_sum"), F.col("catalog_dim_sum")),
        }
    )


def direction(change, value, base):
    """Sign of a change; when the change is NULL because the base is 0, the sign of the difference."""
    return F.when(change.isNotNull(), F.signum(change)).when(base == 0, F.signum(value - base))
