"""Cleaning parcel measurements: deduplication, imputation, orientation and outlier repair.

Group statistics (mode, quartiles, medians) are computed with ``groupBy().agg`` and joined back,
not with windows: Spark's exact ``mode``/``percentile``/``median`` keep a value -> count map per
group and combine it map-side, so a SKU holding a third of all parcels costs one map of distinct
values in the shuffle instead of one task holding all of its rows. The stats side has one row per
group; AQE broadcasts it when small and splits skewed partitions when not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonwise.functions.dims import sorted_triple
from cartonwise.functions.rounding import round_half_even

MEASURES = ["weight", "height", "length", "width"]
DIMS = ["height", "length", "width"]
SPEC_COLUMNS = ["spec_weight", "spec_height", "spec_length", "spec_width"]
GROUP = ["sku", "uom_norm"]

# Columns of the enriched measurement rows, in order.
ENRICHED_COLUMNS = [
    "tran_ts", "invoice_ts", "tracking", "sku", "uom", "uom_norm", "uom_qty", "invoice_rank",
    *MEASURES, *SPEC_COLUMNS, "base_unit", "sales_status", "total_sales", "total_cost",
]


def _tie_break(columns: list[str], exclude: set[str]) -> list:
    return [F.col(c).asc_nulls_last() for c in columns if c not in exclude]


def latest_per_shipment(df: DataFrame) -> DataFrame:
    """One row per (tracking, sku, uom_norm): latest invoice, then latest transaction.

    Rows missing a key or a date drop out. Remaining ties take the row whose other columns are
    smallest, NULLs last, so the survivor never depends on input order. The window key is per
    parcel, so every partition holds a handful of rows and Spark plans a top-1 group limit.
    """
    cols = df.columns
    keys = ["tracking", "sku", "uom_norm"]
    w = Window.partitionBy(*keys).orderBy(
        F.col("invoice_ts").desc_nulls_last(),
        F.col("tran_ts").desc_nulls_last(),
        *_tie_break(cols, set(keys) | {"invoice_ts", "tran_ts"}),
    )
    return (
        df.filter(reduce(Column.__and__, [F.col(c).isNotNull() for c in ("tran_ts", "invoice_ts", *keys)]))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def zero_to_null(df: DataFrame, cols: list[str] = MEASURES) -> DataFrame:
    """A zero measure means 'not measured'."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(0.0)) for c in cols})


def invoice_backfill(df: DataFrame) -> DataFrame:
    """Fill each shipment's missing measures from its older invoices; keep the newest invoice row.

    Within (tran_ts, tracking, sku, uom_norm), newest invoice first, each measure takes the first
    non-NULL value from the row itself onwards; then only the first row is kept. Remaining ties
    are ordered by the other columns, NULLs last. The window key is per parcel.
    """
    keys = ["tran_ts", "tracking", "sku", "uom_norm"]
    cols = ["tran_ts", "invoice_ts", "tracking", "sku", "uom", "uom_norm", "uom_qty", *MEASURES]
    data = zero_to_null(df)
    order = Window.partitionBy(*keys).orderBy(
        F.col("invoice_ts").desc_nulls_last(), *_tie_break(data.columns, set(keys) | {"invoice_ts"})
    )
    ranked = data.withColumn("_pos", F.row_number().over(order))
    filled = {
        m: F.first(F.col(m), ignorenulls=True).over(
            order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        )
        for m in MEASURES
    }
    return ranked.withColumns(filled).filter(F.col("_pos") == 1).select(*cols)


def mode_by_group(df: DataFrame, col: str, keys: list[str] = GROUP) -> DataFrame:
    """Most frequent non-NULL value per group; ties take the smallest value."""
    return df.groupBy(*keys).agg(F.mode(F.col(col), deterministic=True).alias(f"_mode_{col}"))


def impute_mode(df: DataFrame, col: str = "weight", keys: list[str] = GROUP) -> DataFrame:
    """Fill a NULL ``col`` with its group's mode; a group with no values keeps NULL."""
    modes = mode_by_group(df, col, keys)
    return (
        df.join(modes, keys, "left")
        .withColumn(col, F.coalesce(F.col(col), F.col(f"_mode_{col}")))
        .drop(f"_mode_{col}")
        .select(*df.columns)
    )


def weight_mode_imputation(latest: DataFrame) -> DataFrame:
    """Zeros become NULL, then a missing weight takes the mode of its SKU and normalised unit."""
    return impute_mode(zero_to_null(latest), "weight")


# Columns a usable parcel row must have; height may be missing (it becomes 0).
REQUIRED_COLUMNS = ["tran_ts", "tracking", "sku", "uom_norm", "weight", "length", "width"]


def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_COLUMNS,
                    fill: list[str] = MEASURES + SPEC_COLUMNS) -> DataFrame:
    """Drop rows lacking a required column, then set the remaining NULL measures and specs to 0."""
    return df.dropna(subset=required).withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in fill})


def coerce_types(df: DataFrame) -> DataFrame:
    """Pack quantity to one decimal place (half to even); measures stay doubles."""
    return df.withColumn("uom_qty", round_half_even(F.col("uom_qty").cast("double"), 1))


def sort_dimensions(df: DataFrame, triples: list[tuple[str, str, str]]) -> DataFrame:
    """Remove box orientation: each (height, length, width) triple sorted largest first."""
    out = {}
    for triple in triples:
        for name, value in zip(triple, sorted_triple(*[F.col(c) for c in triple])):
            out[name] = value
    return df.withColumns(out)


def parcel_history(imputed: DataFrame) -> DataFrame:
    """Complete, typed, orientation-free measurements per shipment (before outlier repair).

    Rows lacking a date, key, weight, length or width drop; height may be missing and becomes 0.
    Spec gaps become 0, text and money stay NULL. ``uom_qty`` is rounded to one place. Measured
    dims and spec dims are each sorted so height >= length >= width.
    """
    cleaned = sort_dimensions(
        coerce_types(drop_incomplete(imputed)),
        [("height", "length", "width"), ("spec_height", "spec_length", "spec_width")],
    )
    return cleaned.select(
        "tran_ts", "invoice_ts", "tracking", "sku", "uom", "uom_norm", "uom_qty",
        "weight", "height", "length", "width",
        "invoice_rank", "spec_weight", "spec_height", "spec_length",
        "spec_width", "base_unit", "sales_status", "total_sales", "total_cost",
    )


def original_measurements(history: DataFrame, repaired: DataFrame) -> DataFrame:
    """Every parcel's measures before repair, as ``*_original``, beside the repaired ones."""
    keys = ["tracking", "sku", "uom_norm"]
    before = history.select(*(F.col(c).alias(f"_{c}") for c in keys), "uom", *[F.col(m).alias(f"{m}_original") for m in MEASURES])
    same = [F.col(f"_{c}").eqNullSafe(F.col(c)) for c in keys]
    return before.join(repaired.select(*keys, *MEASURES), same[0] & same[1] & same[2]).select(
        "tracking", "sku", "uom", "uom_norm", *[f"{m}_original" for m in MEASURES], *MEASURES)


def value_counts(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Rows per group and distinct non-NULL value (``_v``, ``_c``), combined before the shuffle."""
    return df.filter(F.col(col).isNotNull()).groupBy(*keys, F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))


def order_statistics(counts: DataFrame, keys: list[str], qs: list[float]) -> DataFrame:
    """The values on both sides of each quantile (``lo{i}``, ``hi{i}``) and the fraction between (``f{i}``).

    The position of quantile q among the group's n values is q * (n - 1), zero-based. The values are
    located on the running counts of ``value_counts``, so a group's cost is its number of distinct
    values, never its number of rows.
    """
    w = Window.partitionBy(*keys).orderBy("_v")
    ranked = counts.withColumn("_end", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ranked = ranked.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))).withColumn("_start", F.col("_end") - F.col("_c"))
    aggs = []
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("_n") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_start") <= idx) & (idx < F.col("_end"))
            aggs.append(F.min(F.when(hit, F.col("_v"))).alias(f"{side}{i}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"f{i}"))
    return ranked.groupBy(*keys).agg(*aggs)


def exact_quantiles(df: DataFrame, keys: list[str], col: str, qs: list[float]) -> DataFrame:
    """Exact quantiles of ``col`` per group, interpolated as v[lo] + (v[hi] - v[lo]) * frac."""
    return _interpolated(order_statistics(value_counts(df, keys, col), keys, qs), keys, len(qs))


def _interpolated(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    return found.select(*keys, *[(F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * F.col(f"f{i}")).alias(f"q{i}") for i in range(n)])


def _stacked(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """One row per parcel and measure, so that one pass serves all measures."""
    pairs = F.array(*[F.struct(F.lit(c).alias("_measure"), F.col(c).cast("double").alias("_x")) for c in cols])
    return df.select(*keys, F.explode(pairs).alias("_m")).select(*keys, "_m._measure", "_m._x")


def _fences(quartiles: DataFrame, keys: list[str], k: float) -> DataFrame:
    iqr = F.col("q1") - F.col("q0")
    return quartiles.select(*keys, "_measure", (F.col("q0") - F.lit(k) * iqr).alias("lo"), (F.col("q1") + F.lit(k) * iqr).alias("hi"))


def quartile_fences(df: DataFrame, cols: list[str] = MEASURES, keys: list[str] = GROUP, k: float = 1.5) -> DataFrame:
    """Per group and measure, the fences p25 - k*IQR and p75 + k*IQR (exact, interpolated quartiles).

    The measures are stacked long so one pass computes all of them, then pivoted back to one row
    per group.
    """
    bounds = _fences(exact_quantiles(_stacked(df, cols, keys), [*keys, "_measure"], "_x", [0.25, 0.75]), keys, k)
    wide = bounds.groupBy(*keys).pivot("_measure", cols).agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    return wide.select(
        *keys, *[F.col(f"{c}_{side}").alias(f"_{side}_{c}") for c in cols for side in ("lo", "hi")]
    )


def mask_iqr_outliers(df: DataFrame, cols: list[str] = MEASURES, keys: list[str] = GROUP, k: float = 1.5) -> DataFrame:
    """Blank out values strictly outside their group's interquartile fences; rows are kept."""
    fences = quartile_fences(df, cols, keys, k)
    joined = df.join(fences, keys, "left")
    masked = {
        c: F.when((F.col(c) < F.col(f"_lo_{c}")) | (F.col(c) > F.col(f"_hi_{c}")), F.lit(None).cast("double"))
        .otherwise(F.col(c))
        for c in cols
    }
    return joined.withColumns(masked).select(*df.columns)


REPAIRED_COLUMNS = [
    "tran_ts", "invoice_ts", "tracking", "sku", "uom", "uom_norm", "uom_qty", *MEASURES,
    *SPEC_COLUMNS, "base_unit", "sales_status", "total_sales", "total_cost",
]


def median_repair(history: DataFrame, cols: list[str] = MEASURES, keys: list[str] = GROUP, k: float = 1.5) -> DataFrame:
    """Replace outliers and gaps by the median of the group's values inside the fences.

    Fences and medians both come from the counts per distinct value; the parcels themselves are joined
    once, to one row per group.
    """
    by = [*keys, "_measure"]
    counts = value_counts(_stacked(history, cols, keys), by, "_x")
    fences = _fences(_interpolated(order_statistics(counts, by, [0.25, 0.75]), by, 2), keys, k)
    inside = counts.join(fences, by).filter("_v >= lo AND _v <= hi").select(*by, "_v", "_c")
    middle = F.when(F.col("f0") > 0, 0.5 * F.col("lo0") + 0.5 * F.col("hi0")).otherwise(F.col("lo0"))
    both = fences.join(order_statistics(inside, by, [0.5]).select(*by, middle.alias("median")), by, "left")
    wide = both.groupBy(*keys).pivot("_measure", cols).agg(*[F.first(x).alias(x) for x in ("lo", "hi", "median")])
    groups = wide.select(*keys, *[F.col(f"{c}_{x}").alias(f"_{x}_{c}") for c in cols for x in ("lo", "hi", "median")])
    joined = history.join(groups, keys, "left")
    outside = lambda c: F.col(c).isNull() | (F.col(c) < F.col(f"_lo_{c}")) | (F.col(c) > F.col(f"_hi_{c}"))
    repaired = {c: F.when(outside(c), F.col(f"_median_{c}")).otherwise(F.col(c)) for c in cols}
    return joined.withColumns(repaired).select(*REPAIRED_COLUMNS)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count per column of each table, with the table's row count (one scan per table)."""
    result = None
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
        )
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                        for i, c in enumerate(df.columns)
                    ]
                )
            ).alias("_c"),
            F.col("_rows").alias("row_count"),
        ).select("table_name", "_c.column_name", "_c.null_count", "row_count")
        result = stacked if result is None else result.unionByName(stacked)
    return result
