"""Comparing predictions and parcel medians with the supplier specification.

For base units the lower limit is the supplier spec and the upper limit adds a tolerance that
depends on the spec weight: +0.31 lb and +3 in per dim under 1 lb, else +3 lb and +5 in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.functions.rounding import round_half_even
from cartonwise.functions.uom import normalize_uom
from cartonwise.operators.prediction import parse_base_unit

MEASURES = ["weight", "height", "length", "width"]
DIMS = ["height", "length", "width"]

# Tolerance tiers: (weight added, added per dim) below 1 lb of spec weight, and from 1 lb up.
LIGHT_TOLERANCE = (0.31, 3.0)
HEAVY_TOLERANCE = (3.0, 5.0)
LIGHT_LIMIT_LB = 1.0


def _tier(spec_weight, light: float, heavy: float):
    return F.when(spec_weight < F.lit(LIGHT_LIMIT_LB), F.lit(light)).otherwise(F.lit(heavy))


def tolerance_limits(spec_prefix: str = "spec_") -> dict:
    """Upper limits ``limit_*`` from the spec columns."""
    sw = F.col(f"{spec_prefix}weight")
    limits = {"limit_weight": sw + _tier(sw, LIGHT_TOLERANCE[0], HEAVY_TOLERANCE[0])}
    for d in DIMS:
        limits[f"limit_{d}"] = F.col(f"{spec_prefix}{d}") + _tier(sw, LIGHT_TOLERANCE[1], HEAVY_TOLERANCE[1])
    return limits


def prediction_alerts(df: DataFrame) -> DataFrame:
    """Flag each predicted measure strictly outside [spec, limit]; a zero spec weight clears all."""
    base = F.coalesce(F.col("base_unit"), F.lit(True))
    alerts = {}
    for m in MEASURES:
        outside = (F.col(m) < F.col(f"spec_{m}")) | (F.col(m) > F.col(f"limit_{m}"))
        alerts[f"alert_{m}"] = F.coalesce(base & outside & (F.col("spec_weight") != F.lit(0.0)), F.lit(False))
    return df.withColumns(alerts)


def prediction_table(modal: DataFrame, spec: DataFrame) -> DataFrame:
    """Modal box per (sku, uom) with supplier limits and out-of-band alerts for base units.

    An alert marks a prediction strictly below the spec or strictly above the limit; a spec weight
    of 0 means 'no usable spec' and clears all four. Nothing is clamped: ``final_*`` equals the
    prediction. Non-base units carry no spec, limits or alerts.
    """
    joined = modal.join(spec, ["sku", "uom"], "left").withColumn(
        "base_unit", F.coalesce(F.col("base_unit"), F.lit(True))
    )
    base = F.col("base_unit")
    specs = {f"spec_{m}": F.when(base, F.col(f"spec_{m}")) for m in MEASURES}
    with_spec = joined.withColumns(specs).withColumns(tolerance_limits())
    return prediction_alerts(with_spec).select(
        "sku",
        "uom",
        normalize_uom(F.col("uom")).alias("uom_norm"),
        "box_key",
        *MEASURES,
        "n",
        "length_girth",
        "uom_qty",
        "base_unit",
        *[f"spec_{m}" for m in MEASURES],
        *[f"limit_{m}" for m in MEASURES],
        *[f"alert_{m}" for m in MEASURES],
        *[F.col(m).alias(f"final_{m}") for m in MEASURES],
    )


def sku_medians(repaired: DataFrame) -> DataFrame:
    """Median weight and dim sums per (sku, uom_norm, base unit), with spec and limit medians.

    Exact medians aggregate map-side (value -> count maps), so a hot SKU does not pin one task.
    """
    flag = F.coalesce(parse_base_unit(F.col("base_unit")), F.lit(False))
    sw = F.col("spec_weight")
    spec_dim_sum = F.col("spec_height") + F.col("spec_length") + F.col("spec_width")
    parcels = repaired.select(
        "sku",
        "uom_norm",
        flag.alias("base_unit"),
        "weight",
        (F.col("height") + F.col("length") + F.col("width")).alias("dim_sum"),
        sw.alias("spec_weight"),
        (sw + _tier(sw, LIGHT_TOLERANCE[0], HEAVY_TOLERANCE[0])).alias("limit_weight"),
        spec_dim_sum.alias("spec_dim_sum"),
        (spec_dim_sum + _tier(sw, 3 * LIGHT_TOLERANCE[1], 3 * HEAVY_TOLERANCE[1])).alias("limit_dim_sum"),
    )
    cols = ["weight", "dim_sum", "spec_weight", "limit_weight", "spec_dim_sum", "limit_dim_sum"]
    med = parcels.groupBy("sku", "uom_norm", "base_unit").agg(*[F.median(c).alias(c) for c in cols])
    out = []
    for c in cols:
        v = round_half_even(F.col(c), 2)
        if c not in ("weight", "dim_sum"):
            v = F.when(F.col("base_unit"), v)
        out.append(v.alias(c))
    return med.select("sku", "uom_norm", "base_unit", *out)


def compliance_flags(medians: DataFrame) -> DataFrame:
    """Label rounded medians under / within / over the supplier band; limits count as within."""
    base = F.col("base_unit")
    weight_flag = (
        F.when(~base, F.lit("No spec"))
        .when(F.col("weight") > F.col("limit_weight"), F.lit("Overweight"))
        .when(F.col("weight") < F.col("spec_weight"), F.lit("Underweight"))
        .otherwise(F.lit("Within range"))
    )
    dim_flag = (
        F.when(~base, F.lit("No spec"))
        .when(F.col("dim_sum") > F.col("limit_dim_sum"), F.lit("Over"))
        .when(F.col("dim_sum") < F.col("spec_dim_sum"), F.lit("Under"))
        .otherwise(F.lit("Within range"))
    )
    return medians.withColumns({"weight_flag": weight_flag, "dim_flag": dim_flag})
