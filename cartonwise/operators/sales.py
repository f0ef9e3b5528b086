"""Monthly revenue and its trend per SKU and normalised unit.

Revenue here covers only parcels that survive cleaning, so it is a signal for the SKU's activity,
not total revenue. Monthly series are kept long ``(sku, uom_norm, month, value)``; the wide pivot is
produced only for the published metrics table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonwise.functions.rounding import round_half_even

PAIR = ["sku", "uom_norm"]


def monthly_sales(repaired: DataFrame) -> DataFrame:
    """Revenue per (month of tran_ts, sku, uom_norm); months summing to 0 are dropped."""
    parcels = repaired.select(
        "tran_ts", "invoice_ts", "tracking", "sku", "uom_norm", "uom_qty", "sales_status", "total_sales", "total_cost"
    ).distinct()
    return (
        parcels.withColumn("month", F.date_format("tran_ts", "yyyy-MM"))
        .groupBy("month", "sku", "uom_norm")
        .agg(F.coalesce(F.sum("total_sales"), F.lit(0).cast("decimal(28,2)")).alias("total_sales"))
        .filter(F.col("total_sales") != 0)
        .select("month", "sku", "uom_norm", "total_sales")
    )


def sales_trend(monthly: DataFrame) -> DataFrame:
    """Mean month-on-month relative change per pair, over the months present for any pair.

    A month without a row repeats the previous value (a 0% change); months before a pair's first
    value are skipped. So the changes of a pair are its ratios between consecutive present months
    plus zeros, and their count is the number of global months after its first one. This needs no
    pair x month grid: a lag over the pair's own rows (at most one per month) and the rank of each
    month among the distinct months, which is a table of a few dozen rows at most.
    """
    months = monthly.select("month").distinct()
    month_rank = months.withColumn("_m", F.dense_rank().over(Window.orderBy("month"))).withColumn(
        "_last", F.count(F.lit(1)).over(Window.partitionBy())
    )
    v = round_half_even(F.col("total_sales").cast("double"), 2)
    series = monthly.select(*PAIR, "month", v.alias("_v")).join(F.broadcast(month_rank.select("month", "_m")), "month")
    w = Window.partitionBy(*PAIR).orderBy("_m")
    changes = series.withColumn("_prev", F.lag("_v").over(w)).withColumn(
        "_chg", (F.col("_v") - F.col("_prev")) / F.col("_prev")
    )
    per_pair = changes.groupBy(*PAIR).agg(
        F.min("_m").alias("_first"),
        # Sum in month order so the floating-point result does not depend on shuffle order.
        F.aggregate(
            F.array_sort(F.collect_list(F.when(F.col("_chg").isNotNull(), F.struct("_m", "_chg")))),
            F.lit(0.0),
            lambda acc, x: acc + x["_chg"],
        ).alias("_sum"),
    )
    trend = per_pair.join(F.broadcast(month_rank.select(F.col("_m").alias("_first"), "_last")), "_first")
    n_changes = F.col("_last") - F.col("_first")
    return trend.select(
        *PAIR,
        F.when(n_changes > 0, round_half_even(F.col("_sum") / n_changes, 2)).otherwise(F.lit(0.0)).alias("trend"),
    )


def month_list(monthly: DataFrame) -> list[str]:
    """The distinct months of a monthly series, ascending (a handful of values)."""
    return [r["month"] for r in monthly.select("month").distinct().orderBy("month").collect()]


def sales_pivot(monthly: DataFrame, months: list[str]) -> DataFrame:
    """One column per month, ascending, to 2 places; gaps are 0 for pairs with any sales."""
    wide = monthly.groupBy(*PAIR).pivot("month", months).agg(F.sum(F.col("total_sales").cast("double")))
    return wide.select(
        *PAIR, *[F.coalesce(round_half_even(F.col(f"`{m}`"), 2), F.lit(0.0)).alias(m) for m in months]
    )


def sku_metrics(flags: DataFrame, monthly: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Compliance rows with monthly revenue columns and the trend; SKUs without sales keep NULL."""
    months = month_list(monthly) if months is None else months
    pivot = sales_pivot(monthly, months)
    trend = sales_trend(monthly)
    return flags.join(pivot, PAIR, "left").join(trend, PAIR, "left")
