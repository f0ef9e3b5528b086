"""Shipping cost learned from past invoices, as a second opinion beside the estimate an order carries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT = ["sku", "uom", "uom_qty"]


def learned_costs(past: DataFrame, new: DataFrame) -> DataFrame:
    """``new`` cost lines with ``learned_cost``, the usual cost of such a line in ``past``.

    That is the median over lines of the same product and pack; where there is none, over lines whose order
    carried about the same estimate; else over all. Only what an order says of ``new`` lines is looked at.
    """
    # Estimates a fifth apart share a class; a zero or missing one is a class of its own.
    estimate = F.col("estimated_cost").cast("double")
    classed = lambda df: df.withColumn("_class", F.when(estimate > 0, F.floor(F.log(estimate) / 0.2)))
    past = classed(past.filter("cost IS NOT NULL"))
    usual = lambda name: F.median(F.col("cost").cast("double")).alias(name)
    lines = classed(new)
    for keys, name in ((PRODUCT, "_product"), (["_class"], "_similar")):
        known = past.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(usual(name))
        same = F.lit(True)
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        lines = lines.join(known, same, "left")
    # One row, so every task can hold it.
    lines = lines.join(F.broadcast(past.agg(usual("_any"))), how="cross")
    return lines.select(*new.columns, F.coalesce("_product", "_similar", "_any").alias("learned_cost"))
