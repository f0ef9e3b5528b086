"""Billed shipping cost against the estimate made at order time, and the carrier manifest.

Charges are attributed to order lines the same way measurements are (single-SKU, single-pack
orders), then summed per billed parcel and order line. Money stays decimal through the sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.config import RunConfig
from cartonwise.functions.dates import iso_week, iso_year
from cartonwise.functions.rounding import round_half_even
from cartonwise.functions.text import not_blank
from cartonwise.functions.uom import normalize_uom
from cartonwise.operators.attribution import in_shared_runs, shared_runs, single_pack_lines
from cartonwise.operators.carriers import fedex_tracking

COST_KEY = ["invoice_ts", "tracking", "fulfillment_order", "sku", "uom", "uom_qty"]
MONEY = "decimal(28,2)"


def fedex_charges(fedex: DataFrame) -> DataFrame:
    """Largest FedEx net charge per (invoice date, tracking)."""
    return (
        fedex.select("invoice_date", fedex_tracking(fedex).alias("tracking"), "net_charge")
        .groupBy("invoice_date", "tracking")
        .agg(F.max("net_charge").cast(MONEY).alias("net_charge"))
        .select(
            F.lit("fedex").alias("carrier"),
            F.col("invoice_date").cast("timestamp_ntz").alias("tran_ts"),
            F.col("invoice_date").cast("timestamp_ntz").alias("invoice_ts"),
            "tracking",
            "net_charge",
        )
    )


def ups_charges(ups: DataFrame) -> DataFrame:
    """Sum of UPS charge lines per (transaction date, invoice date, tracking); repeats count."""
    return (
        ups.groupBy("transaction_date", "invoice_date", "tracking")
        .agg(F.sum("net_charge").cast(MONEY).alias("net_charge"))
        .select(
            F.lit("ups").alias("carrier"),
            F.col("transaction_date").cast("timestamp_ntz").alias("tran_ts"),
            F.col("invoice_date").cast("timestamp_ntz").alias("invoice_ts"),
            "tracking",
            "net_charge",
        )
    )


def usps_charges(feed: DataFrame) -> DataFrame:
    """Distinct USPS charges: equal charges with equal times collapse to one."""
    return feed.select(
        F.lit("usps").alias("carrier"),
        "tran_ts",
        "invoice_ts",
        "tracking",
        F.col("net_charge").cast(MONEY).alias("net_charge"),
    ).distinct()


def carrier_charges(fedex: DataFrame, ups: DataFrame, usps_feed_rows: DataFrame) -> DataFrame:
    """Net charge per parcel and billing date from all three carriers, stacked."""
    return fedex_charges(fedex).unionByName(ups_charges(ups)).unionByName(usps_charges(usps_feed_rows))


def shipment_costs(
    charges: DataFrame, shipping: DataFrame, orders: DataFrame, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """Billed and estimated cost per (invoice_ts, tracking, fulfilment order, sku, uom, uom_qty).

    Only invoices later than the cost window's cutoff count. The charge is summed over the joined
    rows, so a repeated order line doubles it, as the billing data does.
    """
    cutoff = cfg.as_of - dt.timedelta(days=cfg.cost_days)
    return line_costs(charges.filter(F.to_date("invoice_ts") > F.lit(cutoff)), single_pack_lines(shipping, orders))


def line_costs(charges: DataFrame, pack_lines: DataFrame) -> DataFrame:
    """The charges summed per invoice and order line, for ``pack_lines`` (see ``single_pack_lines``).

    If both sides have ``_runs`` (one bit per run that they belong to), only rows that share one count.
    """
    recent = charges.filter(not_blank(F.col("tracking")))
    lines = pack_lines.select(
        "tracking", "fulfillment_order", "sku", "uom", "uom_qty", "estimated_cost", *shared_runs(charges, pack_lines)
    )
    return (
        in_shared_runs(recent.join(lines, "tracking", "inner"))
        .groupBy(*COST_KEY)
        .agg(F.sum("net_charge").cast(MONEY).alias("cost"), F.max("estimated_cost").alias("estimated_cost"))
        .select("invoice_ts", "tracking", "fulfillment_order", "cost", "sku", "uom", "uom_qty", "estimated_cost")
    )


def relative_change(value, base, digits: int = 2):
    """(value - base) / base rounded half to even; NULL when base is 0 or NULL or value is NULL.

    The difference is exact in decimal; the ratio is taken in double.
    """
    diff = (value - base).cast("double")
    return F.when(base != 0, round_half_even(diff / base.cast("double"), digits))


def cost_variance(costs: DataFrame) -> DataFrame:
    """The cost log: relative change of billed over estimated cost, with the ISO week of the invoice."""
    return costs.withColumn("uom_norm", normalize_uom(F.col("uom"))).withColumns(
        {
            "cost_change": relative_change(F.col("cost"), F.col("estimated_cost")),
            "iso_week": iso_week(F.col("invoice_ts")),
            "iso_year": iso_year(F.col("invoice_ts")),
        }
    )


def shipment_manifest(costs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each billed parcel with its predicted package dims and weight (by sku and raw unit).

    ``billed_weight`` is the predicted weight, not what the carrier billed. Predictions have one
    row per (sku, uom), so the join cannot multiply costs.
    """
    p = predictions.select(
        "sku",
        "uom",
        F.col("final_height").alias("package_height"),
        F.col("final_length").alias("package_length"),
        F.col("final_width").alias("package_width"),
        F.col("final_weight").alias("billed_weight"),
    )
    return costs.join(p, ["sku", "uom"], "left").select(
        "tracking",
        F.col("fulfillment_order").alias("shipper_reference"),
        "package_height",
        "package_length",
        "package_width",
        "billed_weight",
        F.col("cost").alias("net_charge"),
    )
