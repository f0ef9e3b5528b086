"""Predicting each SKU's box and weight: the most frequent two-inch box cell.

Parcels are binned on a fixed grid (not clustered), each cell is summarised, and the cell with the
most parcels wins. All steps aggregate first, so the ranking windows run over one row per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonwise.functions.rounding import round_half_even

MEASURES = ["weight", "height", "length", "width"]
SPEC_COLUMNS = ["spec_weight", "spec_height", "spec_length", "spec_width"]


def box_key(bin_size: float = 2.0):
    """Grid cell of a parcel: floor(dim / bin) for each sorted dim, joined by '_' ('5_4_1')."""
    cell = [F.floor(F.col(d) / F.lit(bin_size)).cast("bigint").cast("string") for d in ("height", "length", "width")]
    return F.concat_ws("_", *cell)


def box_bin_stats(repaired: DataFrame, bin_size: float = 2.0) -> DataFrame:
    """Per (sku, raw uom, cell): largest dims, mean weight, parcel count and length plus girth.

    Grouping is on the raw unit text. The aggregation combines map-side, so the shuffle carries
    one row per cell and map task, whatever the skew of SKUs.
    """
    stats = (
        repaired.withColumn("box_key", box_key(bin_size))
        .groupBy("sku", "uom", "box_key")
        .agg(
            F.max("height").alias("height"),
            F.max("length").alias("length"),
            F.max("width").alias("width"),
            # Exact decimal mean: the same value whatever the order rows are summed in.
            F.avg(F.col("weight").cast("decimal(38,18)")).cast("double").alias("weight"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return stats.withColumn(
        "length_girth", F.col("height") + F.lit(2.0) * F.col("length") + F.lit(2.0) * F.col("width")
    )


def modal_box(stats: DataFrame) -> DataFrame:
    """Per (sku, uom), the cell with most parcels, then largest length plus girth, then smallest key.

    Dims round to whole numbers and weight to 2 places, half to even.
    """
    w = Window.partitionBy("sku", "uom").orderBy(
        F.col("n").desc(), F.col("length_girth").desc(), F.col("box_key").asc()
    )
    top = stats.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return top.select(
        "sku",
        "uom",
        "box_key",
        round_half_even(F.col("weight"), 2).alias("weight"),
        round_half_even(F.col("height"), 0).alias("height"),
        round_half_even(F.col("length"), 0).alias("length"),
        round_half_even(F.col("width"), 0).alias("width"),
        "n",
        "length_girth",
    )


def parse_base_unit(col):
    """Loose base-unit text: 'true'/'false' in any case and trimmed; anything else is unknown."""
    t = F.lower(F.trim(col))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def supplier_spec(repaired: DataFrame) -> DataFrame:
    """One supplier spec and base-unit flag per (sku, uom), from the repaired parcel rows.

    Largest spec per (sku, uom, uom_qty, flag); then per (sku, uom) prefer true, false, unknown,
    then the smallest pack quantity and specs. Unknown finally counts as a base unit.
    """
    per_flag = (
        repaired.withColumn("_flag", parse_base_unit(F.col("base_unit")))
        .groupBy("sku", "uom", "uom_qty", "_flag")
        .agg(*[F.max(c).alias(c) for c in SPEC_COLUMNS])
    )
    flag_rank = F.when(F.col("_flag") == F.lit(True), 0).when(F.col("_flag") == F.lit(False), 1).otherwise(2)
    w = Window.partitionBy("sku", "uom").orderBy(
        flag_rank, F.col("uom_qty").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in SPEC_COLUMNS]
    )
    return (
        per_flag.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(
            "sku", "uom", "uom_qty", F.coalesce(F.col("_flag"), F.lit(True)).alias("base_unit"), *SPEC_COLUMNS
        )
    )


def base_unit_upload(modal: DataFrame, spec: DataFrame) -> DataFrame:
    """Predictions of base units (or of units with no spec row), in catalog-upload form."""
    s = spec.select("sku", "uom", "uom_qty", F.col("base_unit").alias("_base"))
    return (
        modal.join(s, ["sku", "uom"], "left")
        .filter(F.coalesce(F.col("_base"), F.lit(True)))
        .select("sku", "uom", "uom_qty", *MEASURES)
    )
