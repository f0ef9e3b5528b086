"""Conforming the carrier feeds into parcel measurements.

Each carrier bills in its own layout. These operators window each feed on its invoice date, build a
common tracking key, parse dimension text, fill gaps from the warehouse packing log and stack the
carriers into one parcel table: (carrier, tran_ts, invoice_ts, tracking, weight, height, length,
width, order_ref).

Scale notes: the packing-log fallback is a left join on tracking, a per-parcel key with no hot
value, so it plans as a sort-merge join (or a broadcast when AQE measures a small side). Date
windows are literal bounds on typed date columns and reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonwise.config import RunConfig, add_months
from cartonwise.functions.dates import parse_text_date, parse_text_timestamp
from cartonwise.functions.dims import dimension_parts, part_numbers, split_dimensions
from cartonwise.functions.text import not_blank, to_number

MEASURES = ["weight", "height", "length", "width"]
DIMS = ["height", "length", "width"]


def months_before(as_of: dt.date, months: int) -> dt.date:
    return add_months(as_of, -months)


def after_cutoff(col, cutoff: dt.date):
    """Strictly later than the cutoff day (the cutoff day itself is excluded)."""
    return col > F.lit(cutoff)


def tracking_key(carrier: str, df: DataFrame):
    """The parcel key of a carrier's rows: FedEx prefix followed by id (NULL if either is NULL),
    USPS without apostrophes, UPS and the packing log as given."""
    if carrier == "fedex":
        return F.concat(F.col("tracking_prefix"), F.col("tracking_id"))
    if carrier == "usps":
        return F.regexp_replace("tracking", "'", "")
    return F.col("tracking")


def valid_date_rows(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Keep rows whose text column parses as a date; optionally add the parsed date as ``out``."""
    parsed = parse_text_date(F.col(col))
    df = df.withColumn(out or "_parsed_date", parsed).filter(F.col(out or "_parsed_date").isNotNull())
    return df if out else df.drop("_parsed_date")


def parse_dimensions(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Add ``{prefix}height``, ``{prefix}length``, ``{prefix}width`` parsed from 'HxLxW' text."""
    h, l, w = split_dimensions(F.col(col))
    return df.withColumns({f"{prefix}height": h, f"{prefix}length": l, f"{prefix}width": w})


def dimension_text_parse(box_log: DataFrame, ups: DataFrame) -> DataFrame:
    """Every distinct dimension text of the packing log and UPS lines parsed into three numbers."""
    texts = (
        box_log.select(F.col("dimensions").alias("dim_text"))
        .unionByName(ups.select(F.col("package_dimensions").alias("dim_text")))
        .unionByName(ups.select(F.col("keyed_dimensions").alias("dim_text")))
        .filter(F.col("dim_text").isNotNull())
        .distinct()
    )
    return parse_dimensions(texts, "dim_text")


def box_measurements(box_log: DataFrame) -> DataFrame:
    """Fallback measurements from the packing log: one row per record with a valid order date.

    Dimension text is parsed only when it has at least 5 characters after right-trimming;
    shorter text, and NULL, gives 0 for all three dims.
    """
    df = valid_date_rows(box_log, "order_date", out="_order_date").withColumn(
        "_parts", dimension_parts(F.col("dimensions"))
    )
    h, l, w = part_numbers(F.col("_parts"))
    usable = F.coalesce(F.length(F.rtrim(F.col("dimensions"))) >= 5, F.lit(False))
    return df.select(
        "tracking",
        F.col("_order_date").alias("order_date"),
        "weight",
        F.when(usable, h).otherwise(F.lit(0.0)).alias("height"),
        F.when(usable, l).otherwise(F.lit(0.0)).alias("length"),
        F.when(usable, w).otherwise(F.lit(0.0)).alias("width"),
        "order_ref",
    )


def conform_postage(feed: DataFrame, cutoff: dt.date) -> DataFrame:
    """One postage feed in common form: distinct rows with a transaction date after ``cutoff``."""
    return (
        feed.select(
            F.col("postmark_ts").cast("timestamp_ntz").alias("tran_ts"),
            parse_text_timestamp(F.col("transaction_ts")).alias("invoice_ts"),
            tracking_key("usps", feed).alias("tracking"),
            *MEASURES,
            "net_charge",
        )
        .filter(F.col("invoice_ts").isNotNull())
        .filter(after_cutoff(F.to_date("invoice_ts"), cutoff))
        .distinct()
    )


def usps_feed(monthly: DataFrame, weekly: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Align the monthly and weekly postage feeds, window and deduplicate each, and stack them.

    Rows present in both feeds are kept twice here; ``usps_measurements`` merges them.
    """
    return conform_postage(monthly, months_before(cfg.as_of, cfg.usps_monthly_months)).unionByName(
        conform_postage(weekly, months_before(cfg.as_of, cfg.usps_weekly_months)))


def fedex_tracking(fedex: DataFrame):
    """FedEx tracking is the prefix followed by the id; NULL when either part is NULL."""
    return tracking_key("fedex", fedex)


def _line_measures(own: dict, from_box: dict) -> list:
    """A line's own measures, and for each whether the packing log's value replaces it."""
    return [own[m].cast("double").alias(m) for m in MEASURES] + [
        from_box[m].alias(f"box_{m}_wanted") for m in MEASURES]


def fedex_lines(fedex: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """FedEx lines of the lookback. A blank dim (NULL, '' or spaces) wants the box value; the text '0'
    stays 0. Weight never falls back to the box."""
    lines = fedex.filter(after_cutoff(F.col("invoice_date"), months_before(cfg.as_of, cfg.fedex_months)))
    own = {d: F.when(not_blank(F.col(d)), to_number(F.col(d))) for d in DIMS} | {"weight": F.col("actual_weight")}
    blank = {d: ~F.coalesce(not_blank(F.col(d)), F.lit(False)) for d in DIMS} | {"weight": F.lit(False)}
    return lines.select(F.col("invoice_date").alias("tran_date"), "invoice_date", fedex_tracking(fedex).alias("tracking"), *_line_measures(own, blank))


def ups_lines(ups: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """UPS lines of the lookback with one source for all dims, recorded as ``priority``: 1 non-blank package
    text (even if it does not parse), 2 keyed text of at least 5 characters, 3 the box.

    Weight is the entered one, else the billed one (each when neither 0 nor NULL), else the box's.
    """
    lines = ups.filter(after_cutoff(F.col("invoice_date"), months_before(cfg.as_of, cfg.ups_months))).withColumns({
        "_pkg": dimension_parts(F.col("package_dimensions")), "_keyed": dimension_parts(F.col("keyed_dimensions")),
        "priority": F.when(not_blank(F.col("package_dimensions")), F.lit(1))
        .when(F.coalesce(F.length(F.rtrim(F.col("keyed_dimensions"))) >= 5, F.lit(False)), F.lit(2))
        .otherwise(F.lit(3)),
    })
    texts = zip(DIMS, part_numbers(F.col("_pkg")), part_numbers(F.col("_keyed")))
    own = {d: F.when(F.col("priority") == 1, pkg).when(F.col("priority") == 2, keyed) for d, pkg, keyed in texts}
    own["weight"] = F.when(_nonzero("entered_weight"), F.col("entered_weight")).when(_nonzero("billed_weight"), F.col("billed_weight"))
    missing = {d: F.col("priority") == 3 for d in DIMS} | {"weight": ~_nonzero("entered_weight") & ~_nonzero("billed_weight")}
    return lines.select(F.col("transaction_date").alias("tran_date"), "invoice_date", "tracking", "priority", *_line_measures(own, missing))


def usps_lines(feed: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """USPS rows of the lookback with a tracking; each NULL measure wants the box value (0 stays 0)."""
    cutoff = months_before(cfg.as_of, cfg.usps_measure_months)
    rows = feed.filter(F.col("tracking").isNotNull()).filter(after_cutoff(F.to_date("invoice_ts"), cutoff))
    return rows.select("tran_ts", "invoice_ts", "tracking", *_line_measures(
        {m: F.col(m) for m in MEASURES}, {m: F.col(m).isNull() for m in MEASURES}))


def fill_from_box(lines: DataFrame, box: DataFrame) -> DataFrame:
    """Put the packing log's values where lines want them, and add its ``order_ref``.

    Several packing records of a tracking multiply its lines.
    """
    boxes = box.select("tracking", *[F.col(m).alias(f"box_{m}") for m in MEASURES], "order_ref")
    filled = {m: F.when(F.col(f"box_{m}_wanted"), F.col(f"box_{m}")).otherwise(F.col(m)) for m in MEASURES}
    return lines.join(boxes, "tracking", "left").withColumns(filled).drop(*[f"box_{m}{end}" for m in MEASURES for end in ("", "_wanted")])


def fedex_measurements(fedex: DataFrame, box: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """FedEx parcel measurements of the lookback, blank dims filled from the packing log.

    Lines are grouped by date, tracking and resolved dims.
    """
    return (
        fill_from_box(fedex_lines(fedex, cfg), box)
        .groupBy("tran_date", "invoice_date", "tracking", *DIMS)
        .agg(F.max("weight").alias("weight"), F.max("order_ref").alias("order_ref"))
        .select("tran_date", "invoice_date", "tracking", *MEASURES, "order_ref")
    )


def ups_resolved_lines(ups: DataFrame, box: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Weight and one dimension source for every UPS line of the lookback (see ``ups_lines``)."""
    return fill_from_box(ups_lines(ups, cfg), box).select("tran_date", "invoice_date", "tracking", *MEASURES, "order_ref", "priority")


def _nonzero(name: str):
    return F.coalesce(F.col(name) != 0, F.lit(False))


def _best_line_first(day: str, tran: str) -> list:
    """Best dimension source, then latest invoice; weight plays no part. Remaining ties take the line whose
    other columns are smallest (NULLs last), so the choice is deterministic."""
    return [F.col("priority").asc(), F.col(day).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in (tran, *MEASURES, "order_ref")]]


def ups_measurements(resolved: DataFrame) -> DataFrame:
    """One UPS line per tracking, the best one. Tracking is a per-parcel key, so each window partition is a
    handful of lines."""
    w = Window.partitionBy("tracking").orderBy(*_best_line_first("invoice_date", "tran_date"))
    best = resolved.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return best.select("tran_date", "invoice_date", "tracking", *MEASURES, "order_ref")


def usps_measurements(feed: DataFrame, box: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """USPS measurements of the lookback; each NULL measure takes the box value (0 stays 0)."""
    filled = fill_from_box(usps_lines(feed, cfg), box)
    return filled.select("tran_ts", "invoice_ts", "tracking", *MEASURES, "order_ref").distinct()


def parcel_lines(fedex: DataFrame, ups: DataFrame, feeds: list[DataFrame], cfg: RunConfig = RunConfig()) -> list[DataFrame]:
    """The lines of FedEx, UPS and each postage feed in common form, before the packing log fills their gaps."""
    days = {"tran_ts": F.col("tran_date").cast("timestamp_ntz"), "invoice_ts": F.col("invoice_date").cast("timestamp_ntz")}
    return [
        fedex_lines(fedex, cfg).withColumns({"carrier": F.lit("fedex")} | days).drop("tran_date", "invoice_date"),
        ups_lines(ups, cfg).withColumns({"carrier": F.lit("ups")} | days).drop("tran_date", "invoice_date"),
        *(usps_lines(feed, cfg).withColumn("carrier", F.lit("usps")) for feed in feeds),
    ]


def merge_lines(lines: list[DataFrame], box: DataFrame, *more: Column) -> DataFrame:
    """``parcel_lines`` stacked, with their gaps filled; equal ones merge, with ``more`` aggregated over them."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), lines)
    # Only FedEx lines merge when their weight or order reference differ.
    apart = F.when(F.col("carrier") != "fedex", F.struct("weight", "order_ref"))
    return fill_from_box(stacked, box).withColumn("_apart", apart).groupBy(
        "carrier", "tran_ts", "invoice_ts", "tracking", *DIMS, "priority", "_apart").agg(
        F.max("weight").alias("weight"), F.max("order_ref").alias("order_ref"), *more)


def measure_parcels(fedex: DataFrame, ups: DataFrame, feed: DataFrame, box: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """``carrier_measurements`` of all three carriers with a single join with the packing log.

    The lines are stacked first. All that follows the join groups by tracking and more, so the rows are
    shuffled once.
    """
    merged = merge_lines(parcel_lines(fedex, ups, [feed], cfg), box)
    w = Window.partitionBy("tracking", "carrier").orderBy(*_best_line_first("invoice_ts", "tran_ts"))
    kept = merged.withColumn("_rn", F.row_number().over(w)).filter((F.col("carrier") != "ups") | (F.col("_rn") == 1))
    return kept.select("carrier", "tran_ts", "invoice_ts", "tracking", *MEASURES, "order_ref")


def measure_parcels_by_run(lines: list[DataFrame], box: DataFrame) -> DataFrame:
    """``measure_parcels`` for several runs at once, from ``parcel_lines`` with ``_runs``.

    ``_runs`` has one bit for each run that reaches the line; in the result, for each that keeps the parcel.
    """
    merged = merge_lines(lines, box, F.bit_or("_runs").alias("_runs"))
    better = Window.partitionBy("tracking", "carrier").orderBy(*_best_line_first("invoice_ts", "tran_ts")).rowsBetween(
        Window.unboundedPreceding, -1)
    # A UPS line stands for its tracking in the runs that reach no better one.
    taken = F.when(F.col("carrier") == "ups", F.coalesce(F.bit_or("_runs").over(better), F.lit(0))).otherwise(F.lit(0))
    kept = merged.withColumn("_taken", taken).withColumn("_runs", F.col("_runs").bitwiseAND(F.bitwise_not("_taken")))
    return kept.filter("_runs != 0").select("carrier", "tran_ts", "invoice_ts", "tracking", *MEASURES, "order_ref", "_runs")


def carrier_measurements(fedex: DataFrame, ups: DataFrame, usps: DataFrame) -> DataFrame:
    """Stack the three carriers into one parcel table; repeats within and across carriers stay."""

    def dated(df: DataFrame, carrier: str) -> DataFrame:
        return df.select(
            F.lit(carrier).alias("carrier"),
            F.col("tran_date").cast("timestamp_ntz").alias("tran_ts"),
            F.col("invoice_date").cast("timestamp_ntz").alias("invoice_ts"),
            "tracking",
            *[F.col(m).cast("double").alias(m) for m in MEASURES],
            "order_ref",
        )

    usps_rows = usps.select(
        F.lit("usps").alias("carrier"),
        F.col("tran_ts").cast("timestamp_ntz").alias("tran_ts"),
        F.col("invoice_ts").cast("timestamp_ntz").alias("invoice_ts"),
        "tracking",
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
        "order_ref",
    )
    return dated(fedex, "fedex").unionByName(dated(ups, "ups")).unionByName(usps_rows)
