"""Report queries over the published tables: filters, histograms, summaries and rankings.

Every report runs over all SKUs at once; an empty selection list means no filter. Summaries are
single aggregations (map-side combined); rankings use a distributed global rank.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonwise.functions.dates import ordinal_day_label
from cartonwise.functions.rounding import round_half_even
from cartonwise.operators.drift import direction
from cartonwise.operators.ranking import global_rank

MEASURES = ["weight", "height", "length", "width"]


def _in(col, values: Sequence | None):
    return F.lit(True) if not values else col.isin(list(values))


def facet_values(history: DataFrame, metrics: DataFrame, drift: DataFrame, cost_log: DataFrame) -> DataFrame:
    """Selectable values of the report filters as (facet, sku, value) text rows."""
    null_sku = F.lit(None).cast("string")

    def facet(df: DataFrame, name: str, value, sku=None) -> DataFrame:
        return df.select(
            F.lit(name).alias("facet"), (sku if sku is not None else null_sku).alias("sku"), value.cast("string").alias("value")
        )

    parts = [
        facet(history, "sku", F.col("sku")),
        facet(history, "uom_norm", F.col("uom_norm"), F.col("sku")),
        facet(metrics, "weight_flag", F.col("weight_flag")),
        facet(metrics, "dim_flag", F.col("dim_flag")),
        facet(drift, "run_date", F.date_format("run_date", "yyyy-MM-dd")),
        facet(drift, "drift_week", F.col("iso_week")),
        facet(cost_log, "invoice_date", F.date_format(F.to_date("invoice_ts"), "yyyy-MM-dd")),
        facet(cost_log, "cost_week", F.col("iso_week")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull()).distinct()


def sku_history_report(history: DataFrame, skus: Sequence[str] = (), uom_norms: Sequence[str] = ()) -> DataFrame:
    """A chosen SKU's parcels: dates, tracking, unit and measures (filter on the normalised unit)."""
    return history.filter(_in(F.col("sku"), skus) & _in(F.col("uom_norm"), uom_norms)).select(
        "tran_ts", "invoice_ts", "tracking", "sku", "uom", "uom_norm", *MEASURES
    )


def sku_prediction_report(predictions: DataFrame, skus: Sequence[str] = (), uom_norms: Sequence[str] = ()) -> DataFrame:
    """A chosen SKU's final measures with the supplier lower (spec) and upper (limit) bounds."""
    return predictions.filter(_in(F.col("sku"), skus) & _in(F.col("uom_norm"), uom_norms)).select(
        "sku", "uom", "uom_norm",
        *[f"final_{m}" for m in MEASURES], *[f"spec_{m}" for m in MEASURES], *[f"limit_{m}" for m in MEASURES],
    )


def measure_histogram(history: DataFrame, width: float = 0.1) -> DataFrame:
    """Counts per bin of each measure per (sku, uom_norm); bins centred on multiples of ``width``.

    Bin k holds (k - 0.5)w < x <= (k + 0.5)w; values within 1e-8 widths of an edge go to the lower
    bin. Only non-empty bins are produced.
    """
    long = history.select(
        "sku",
        "uom_norm",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in MEASURES])).alias("_m"),
    ).select("sku", "uom_norm", "_m.measure", "_m.x")
    k = F.ceil(F.col("x") / F.lit(width) - F.lit(0.5) - F.lit(1e-8))
    return (
        long.filter(F.col("x").isNotNull())
        .withColumn("_k", k)
        .groupBy("sku", "uom_norm", "measure", "_k")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("sku", "uom_norm", "measure", (F.col("_k") * F.lit(width)).alias("bin_center"), "n")
    )


def flag_distribution(metrics: DataFrame) -> DataFrame:
    """Count and share of metrics rows per weight flag and per dims flag, with a 1-place label."""
    long = metrics.select(
        F.explode(
            F.array(
                F.struct(F.lit("weight").alias("flag_kind"), F.col("weight_flag").alias("flag")),
                F.struct(F.lit("dims").alias("flag_kind"), F.col("dim_flag").alias("flag")),
            )
        ).alias("_f")
    ).select("_f.flag_kind", "_f.flag")
    counts = long.groupBy("flag_kind", "flag").agg(F.count(F.lit(1)).alias("n"))
    # Every metrics row has one flag of each kind, so a kind's counts add up to the row count. The
    # window runs over the few flag rows of each kind.
    total = F.sum("n").over(Window.partitionBy("flag_kind"))
    pct = F.lit(100.0) * F.col("n") / F.col("_total")
    return counts.withColumn("_total", total).select(
        "flag_kind",
        "flag",
        "n",
        pct.alias("pct"),
        F.concat(F.format_string("%.1f", round_half_even(pct, 1)), F.lit("%")).alias("label"),
    )


def compliance_report(metrics: DataFrame, weight_flags: Sequence[str] = (), dim_flags: Sequence[str] = (),
                      months: int = 4) -> DataFrame:
    """Metrics rows with the chosen weight and dims flags (empty: all), showing medians, limits,
    flags, the last ``months`` monthly revenue columns and the trend, with a negative-trend mark."""
    month_cols = sorted(c for c in metrics.columns if len(c) == 7 and c[4] == "-" and c[:4].isdigit())[-months:]
    rows = metrics.filter(_in(F.col("weight_flag"), weight_flags) & _in(F.col("dim_flag"), dim_flags))
    return rows.select(
        "sku", "uom_norm", "base_unit", "weight", "spec_weight", "limit_weight", "dim_sum", "spec_dim_sum",
        "limit_dim_sum", "weight_flag", "dim_flag", *[F.col(f"`{m}`").alias(m) for m in month_cols], "trend",
        F.coalesce(F.col("trend") < 0, F.lit(False)).alias("trend_down"),
    )


def period_filter(cost_log: DataFrame, dates: Sequence[dt.date] = (), weeks: Sequence[int] = ()) -> DataFrame:
    """Cost rows in the chosen invoice dates and ISO weeks (both must hold; empty keeps all)."""
    return cost_log.filter(_in(F.to_date("invoice_ts"), dates) & _in(F.col("iso_week"), weeks))


def drift_directions(drift: DataFrame) -> DataFrame:
    return drift.withColumns(
        {
            "_wdir": direction(F.col("weight_change"), F.col("weight"), F.col("catalog_weight")),
            "_ddir": direction(F.col("dims_change"), F.col("dim_sum"), F.col("catalog_dim_sum")),
        }
    )


def drift_summary(drift: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct SKUs compared, and rows whose weight or dims went up or down, in all or per ``by``."""
    d = drift_directions(drift)
    return d.groupBy(*by).agg(
        F.count_distinct("sku").alias("skus"),
        F.count_if(F.col("_wdir") > 0).alias("weight_up"),
        F.count_if(F.col("_wdir") < 0).alias("weight_down"),
        F.count_if(F.col("_ddir") > 0).alias("dims_up"),
        F.count_if(F.col("_ddir") < 0).alias("dims_down"),
    )


def _status(dir_col):
    return F.when(dir_col > 0, F.lit("up")).when(dir_col < 0, F.lit("down")).otherwise(F.lit("unchanged"))


def drift_detail(drift: DataFrame) -> DataFrame:
    """Each drift row's weight and dims labelled up, down or unchanged."""
    d = drift_directions(drift)
    return d.select(
        "run_date", "iso_week", "sku", "uom", "weight_change", "dims_change",
        _status(F.col("_wdir")).alias("weight_status"), _status(F.col("_ddir")).alias("dims_status"),
    )


def drift_drilldown(drift: DataFrame, pairs: Sequence[tuple[str, str]] | DataFrame = ()) -> DataFrame:
    """Predicted beside catalog measures for the chosen (sku, uom) pairs (an empty list: all)."""
    rows = drift
    if isinstance(pairs, DataFrame):
        rows = drift.join(pairs, ["sku", "uom"], "left_semi")
    elif pairs:
        spark = drift.sparkSession
        chosen = spark.createDataFrame(list(pairs), "sku string, uom string")
        rows = drift.join(F.broadcast(chosen), ["sku", "uom"], "left_semi")
    cols = ["sku", "uom", "run_date"]
    for m in MEASURES:
        cols += [m, f"catalog_{m}"]
    return rows.select(*cols, "weight_change", "dims_change")


def cost_deviation(cost_log: DataFrame) -> DataFrame:
    """Signed dollar deviation of billed from estimated cost, and its unrounded ratio."""
    dev = F.col("cost") - F.col("estimated_cost")
    return cost_log.select(
        "invoice_ts", "tracking", "fulfillment_order", "sku", "uom", "uom_qty", "cost", "estimated_cost",
        dev.alias("deviation"),
    ).withColumn(
        "deviation_ratio",
        F.when(F.col("estimated_cost") != 0, F.col("deviation").cast("double") / F.col("estimated_cost").cast("double")),
    )


def cost_summary(cost_log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows above and below estimate, totals and the gap between them, in all or per ``by``."""
    totals = cost_log.groupBy(*by).agg(
        F.count_if(F.col("cost") > F.col("estimated_cost")).alias("above"),
        F.count_if(F.col("cost") < F.col("estimated_cost")).alias("below"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(38,2)").alias("total_cost"),
        F.coalesce(F.sum("estimated_cost"), F.lit(0)).cast("decimal(38,2)").alias("total_estimate"),
    )
    gap = (F.col("total_cost") - F.col("total_estimate")).cast("double") / F.col("total_estimate").cast("double")
    return totals.withColumn(
        "gap_pct", F.when(F.col("total_estimate") != 0, round_half_even(F.lit(100.0) * gap, 2))
    )


def weekly_headlines(drift_log: DataFrame, cost_log: DataFrame) -> DataFrame:
    """Drift and cost summaries side by side for every ISO week that either log has rows of.

    A week missing from one log counts 0 there, and its cost gap is NULL.
    """
    week = ["iso_year", "iso_week"]
    both = drift_summary(drift_log, week).join(cost_summary(cost_log, week), week, "full")
    return both.select(*week, *[
        F.col(c) if c == "gap_pct" else F.coalesce(F.col(c), F.lit(0).cast(both.schema[c].dataType)).alias(c)
        for c in both.columns if c not in week
    ])


def parcel_coverage(parcels: DataFrame, shipping_lines: DataFrame, attributed: DataFrame, history: DataFrame) -> DataFrame:
    """Per carrier, how many distinct billed parcels reach an order, a SKU and the published history.

    The four tables are stacked and grouped once by tracking text, so each step combines before the
    shuffle. A blank tracking counts as no parcel; its carrier is still listed.
    """
    sources = {"on_order": shipping_lines, "attributed": attributed, "in_history": history}
    tracking = F.when(F.trim("tracking") != "", F.col("tracking")).alias("tracking")
    stacked = parcels.select(tracking, "carrier", *[F.lit(False).alias(s) for s in sources])
    for name, df in sources.items():
        stacked = stacked.unionByName(
            df.select(tracking, F.lit(None).cast("string").alias("carrier"), *[F.lit(s == name).alias(s) for s in sources])
        )
    per_parcel = stacked.groupBy("tracking").agg(
        F.collect_set("carrier").alias("carriers"), *[F.bool_or(s).alias(s) for s in sources]
    )
    named = F.col("tracking").isNotNull()
    return per_parcel.withColumn("carrier", F.explode("carriers")).groupBy("carrier").agg(
        F.count("tracking").alias("parcels"), *[F.count_if(named & F.col(s)).alias(s) for s in sources]
    )


def cost_ranking(deviation: DataFrame, direction_: str = "over") -> DataFrame:
    """Overruns by descending ratio (or savings ascending), zero estimates first, with ranks.

    Equal ratios share a rank (1 + rows strictly ahead). The rank is computed without pulling the
    rows into one task: see ``global_rank``.
    """
    if direction_ == "over":
        kept = deviation.filter(F.col("deviation") > 0)
        order = [F.col("deviation_ratio").desc_nulls_first()]
    elif direction_ == "under":
        kept = deviation.filter(F.col("deviation") < 0)
        order = [F.col("deviation_ratio").asc_nulls_first()]
    else:
        raise ValueError("direction must be 'over' or 'under'")
    ranked = global_rank(kept, ["deviation_ratio"], order)
    label = F.concat(F.format_string("%.2f", round_half_even(F.lit(100.0) * F.col("deviation_ratio"), 2)), F.lit("%"))
    return ranked.select(
        "rank", "tracking", "fulfillment_order", "sku", "uom", "uom_qty", "invoice_ts", "cost", "estimated_cost",
        "deviation_ratio", F.when(F.col("deviation_ratio").isNotNull(), label).alias("pct_label"),
    )


def previous_week_window(usps_weekly: DataFrame, as_of: dt.date) -> DataFrame:
    """Postage rows of the Monday-to-Sunday week before ``as_of``'s week, with the period label.

    The label reads like 'May 26th thru June 1st', as the weekly report request words it.
    """
    start = as_of - dt.timedelta(days=as_of.weekday() + 7)
    end = start + dt.timedelta(days=6)
    label = F.concat(ordinal_day_label(F.lit(start)), F.lit(" thru "), ordinal_day_label(F.lit(end)))
    day = F.to_date("postmark_ts")
    return usps_weekly.filter(day.between(F.lit(start), F.lit(end))).withColumn("period_label", label)
