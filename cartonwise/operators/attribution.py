"""Attributing measured parcels to the SKU that was shipped in them.

A parcel's measures say something about a SKU only when the parcel held exactly one pack of
exactly one SKU: the order names one distinct SKU and the line's pack quantity equals the ordered
quantity. The measurement extract then keeps, per parcel, SKU and invoice, the largest measures,
ranks invoices by recency and attaches the supplier specification.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonwise.config import RunConfig, add_months
from cartonwise.functions.text import not_blank
from cartonwise.functions.uom import normalize_uom

MEASURES = ["weight", "height", "length", "width"]
SPEC_COLUMNS = ["spec_weight", "spec_height", "spec_length", "spec_width"]


def single_sku_orders(shipping: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Orders of the lookback whose lines name exactly one distinct non-NULL SKU.

    Two-phase: (order, sku) pairs first, then a count per order. Both phases aggregate map-side,
    so an order with many repeated lines costs one row per distinct SKU in the shuffle.
    """
    start = add_months(cfg.as_of, -cfg.order_months)
    lines = shipping.filter(F.col("order_date").between(F.lit(start), F.lit(cfg.as_of)))
    pairs = lines.filter(F.col("sku").isNotNull()).select("order_id", "sku").distinct()
    return (
        pairs.groupBy("order_id")
        .agg(F.count("sku").alias("_skus"), F.min("sku").alias("sku"))
        .filter(F.col("_skus") == 1)
        .select("order_id", "sku")
    )


def single_sku_runs(lines: DataFrame, n_runs: int) -> DataFrame:
    """Orders that name exactly one distinct non-NULL SKU in some of ``n_runs`` runs, and which (``_runs``).

    ``_runs`` has one bit per run: in ``lines``, for the runs whose lookback holds the line.
    """
    pairs = lines.filter(F.col("sku").isNotNull()).groupBy("order_id", "sku").agg(F.bit_or("_runs").alias("_runs"))
    bits = [F.lit(1 << i).cast("long") for i in range(n_runs)]
    once = [F.when(F.count_if(F.col("_runs").bitwiseAND(bit) != 0) == 1, bit).otherwise(F.lit(0)) for bit in bits]
    return pairs.groupBy("order_id").agg(reduce(Column.bitwiseOR, once).alias("_runs")).filter("_runs != 0")


def single_pack_lines(shipping: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with a non-blank tracking, in a single-SKU order, holding exactly one pack.

    ``try_divide`` makes a zero or NULL quantity a non-match instead of an error. Lines take over the
    ``_runs`` of their order, if ``orders`` has them (see ``single_sku_runs``).
    """
    one_pack = F.try_divide(F.col("uom_qty"), F.col("quantity")) == F.lit(1.0)
    lines = shipping.filter(not_blank(F.col("tracking"))).filter(F.coalesce(one_pack, F.lit(False)))
    if "_runs" in orders.columns:
        return lines.join(orders.select("order_id", "_runs"), "order_id")
    return lines.join(orders.select("order_id"), "order_id", "left_semi")


def parcel_attribution(parcels: DataFrame, shipping: DataFrame, orders: DataFrame) -> DataFrame:
    """Each parcel row joined to each matching single-pack order line on tracking.

    Repeated order lines repeat the parcel, as the billing data does. The parcel side is joined on
    a per-parcel key (tracking), so a hot SKU does not make a hot join key.
    """
    return attribute_to_lines(parcels, single_pack_lines(shipping, orders))


def attribute_to_lines(parcels: DataFrame, pack_lines: DataFrame) -> DataFrame:
    """Parcel rows joined to ``pack_lines`` (see ``single_pack_lines``) on tracking.

    If both sides have ``_runs`` (one bit per run that they belong to), rows keep those they share.
    """
    lines = pack_lines.select("tracking", "sku", "uom", "uom_qty", "order_id", *shared_runs(parcels, pack_lines))
    joined = in_shared_runs(parcels.filter(not_blank(F.col("tracking"))).join(lines, "tracking", "inner"))
    return joined.select(
        "carrier", "tran_ts", "invoice_ts", "tracking", "sku", "uom", "uom_qty", "order_id", *MEASURES,
        *(c for c in joined.columns if c == "_runs")
    )


def shared_runs(rows: DataFrame, lines: DataFrame) -> list[Column]:
    """The runs of ``lines`` as ``_line_runs``, if both tables have some."""
    return [F.col("_runs").alias("_line_runs")] if "_runs" in rows.columns and "_runs" in lines.columns else []


def in_shared_runs(joined: DataFrame) -> DataFrame:
    """Joined rows that both sides have in a run; ``_runs`` becomes the runs they share."""
    if "_line_runs" not in joined.columns:
        return joined
    return joined.withColumn("_runs", F.col("_runs").bitwiseAND(F.col("_line_runs"))).drop("_line_runs").filter("_runs != 0")


def invoice_rank(df: DataFrame) -> DataFrame:
    """Rank invoices newest first within (tran_ts, tracking, sku, uom); ties share a rank."""
    w = Window.partitionBy("tran_ts", "tracking", "sku", "uom").orderBy(F.col("invoice_ts").desc_nulls_last())
    return df.withColumn("invoice_rank", F.rank().over(w).cast("int"))


def max_per_invoice(df: DataFrame) -> DataFrame:
    """One row per dates, tracking, sku, uom, uom_qty and rank; each measure its own maximum."""
    return df.groupBy("tran_ts", "invoice_ts", "tracking", "sku", "uom", "uom_qty", "invoice_rank").agg(
        *[F.max(m).alias(m) for m in MEASURES]
    )


def catalog_spec_rows(catalog: DataFrame) -> DataFrame:
    """Distinct supplier-spec rows of the catalog with case-folded join keys."""
    return (
        catalog.select(
            "sku", "uom", "uom_qty", *SPEC_COLUMNS, "base_unit"
        )
        .distinct()
        .select(
            F.upper(F.rtrim("sku")).alias("_sku_key"),
            F.upper(F.rtrim("uom")).alias("_uom_key"),
            *SPEC_COLUMNS,
            "base_unit",
        )
    )


def attach_supplier_spec(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join catalog specs on SKU and raw unit, ignoring case and trailing spaces.

    Pack quantity is not part of the key, so several catalog rows can multiply a row; the final
    DISTINCT removes exact repeats. The catalog has one row per SKU and unit, so it is a small
    side: AQE broadcasts it when its measured size is under the broadcast threshold.
    """
    keyed = df.withColumns({"_sku_key": F.upper(F.rtrim("sku")), "_uom_key": F.upper(F.rtrim("uom"))})
    return keyed.join(catalog_spec_rows(catalog), ["_sku_key", "_uom_key"], "left").drop("_sku_key", "_uom_key")


def measurement_query(attributed: DataFrame, catalog: DataFrame) -> DataFrame:
    """The measurement extract: per parcel, SKU and invoice the largest measures with specs.

    The rows are hash-partitioned once by tracking. Every later window and aggregate of the
    measurement and cleaning steps is keyed by a superset of tracking (invoice rank, per-invoice
    maximum, distinct, latest per shipment), so they all reuse this one shuffle.
    """
    ranked = max_per_invoice(invoice_rank(attributed.repartition("tracking")))
    return (
        attach_supplier_spec(ranked, catalog)
        .select(
            "tran_ts", "invoice_ts", "tracking", "sku", "uom", "uom_qty", "invoice_rank",
            *MEASURES, *SPEC_COLUMNS, "base_unit",
        )
        .distinct()
    )


def sales_window_scan(sales: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Sales rows of the lookback (order time at or after the cutoff's midnight); repeats stay."""
    start = add_months(cfg.as_of, -cfg.sales_months)
    return sales.filter(F.col("order_ts") >= F.lit(start).cast("timestamp_ntz")).select(
        "tracking", "parent_sku", "sales_status", "total_sales", "total_cost"
    )


def uom_codes(shipping: DataFrame) -> DataFrame:
    """Each distinct unit spelling of the order lines with its normalised code."""
    return (
        shipping.select("uom")
        .filter(F.col("uom").isNotNull())
        .distinct()
        .select("uom", normalize_uom(F.col("uom")).alias("uom_norm"))
    )


def attach_sales(measurements: DataFrame, sales: DataFrame) -> DataFrame:
    """Left-join sales on (tracking, sku = parent_sku), exactly; adds the normalised unit.

    Repeated sales rows repeat the parcel. The join key starts with tracking, a per-parcel value.
    """
    s = sales.select(
        F.col("tracking").alias("_s_tracking"),
        F.col("parent_sku").alias("_s_sku"),
        "sales_status",
        "total_sales",
        "total_cost",
    )
    joined = measurements.join(
        s,
        (measurements["tracking"] == s["_s_tracking"]) & (measurements["sku"] == s["_s_sku"]),
        "left",
    )
    return joined.withColumn("uom_norm", normalize_uom(F.col("uom"))).select(
        "tran_ts", "invoice_ts", "tracking", "sku", "uom", "uom_norm",
        "uom_qty", "invoice_rank", *MEASURES, *SPEC_COLUMNS, "base_unit",
        "sales_status", "total_sales", "total_cost",
    )
