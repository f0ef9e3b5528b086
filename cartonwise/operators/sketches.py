"""Approximate statistics for very large histories: quartile sketches and distinct counts.

Both aggregate with mergeable sketches (Greenwald-Khanna quantile summaries, HyperLogLog++), so
each map task ships one small sketch per group whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.operators.carriers import fedex_tracking

MEASURES = ["weight", "height", "length", "width"]

# Quantile sketch accuracy: rank error at most n / accuracy, here 0.01% of a group's values.
QUANTILE_ACCURACY = 10000
# HyperLogLog++ relative standard deviation of distinct counts.
DISTINCT_RSD = 0.01


def long_measures(df: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., measure, x) with one row per non-NULL measure value."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in MEASURES])
    return (
        df.select(*keys, F.explode(pairs).alias("_m"))
        .select(*keys, "_m.measure", "_m.x")
        .filter(F.col("x").isNotNull())
    )


def approx_measure_quartiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p25, p50, p75 of each measure per (sku, uom_norm), with the exact value count."""
    long = long_measures(history, ["sku", "uom_norm"])
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy)
    return (
        long.groupBy("sku", "uom_norm", "measure")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("sku", "uom_norm", "measure", "n",
                F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


def _week_start(col):
    return F.date_trunc("week", col).cast("date")


def approx_weekly_parcels(fedex: DataFrame, ups: DataFrame, usps_monthly: DataFrame, usps_weekly: DataFrame,
                          rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct parcels billed per carrier and ISO week (Monday start)."""
    keys = (
        fedex.select(F.lit("fedex").alias("carrier"), _week_start(F.col("invoice_date")).alias("week_start"),
                     fedex_tracking(fedex).alias("parcel"))
        .unionByName(ups.select(F.lit("ups").alias("carrier"), _week_start(F.col("invoice_date")).alias("week_start"),
                                F.col("tracking").alias("parcel")))
        .unionByName(
            usps_monthly.unionByName(usps_weekly).select(
                F.lit("usps").alias("carrier"), _week_start(F.col("postmark_ts")).alias("week_start"),
                F.regexp_replace("tracking", "'", "").alias("parcel"),
            )
        )
        .filter(F.col("parcel").isNotNull() & F.col("week_start").isNotNull())
    )
    return keys.groupBy("carrier", "week_start").agg(F.approx_count_distinct("parcel", rsd).alias("parcels"))
