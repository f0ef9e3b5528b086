"""Next-month revenue per SKU and normalised unit from its monthly series.

A least-squares line through (month index, revenue) per pair, evaluated at the month after the
last month present for any pair. The fit uses closed-form sums, so it is one aggregation per pair
(map-side combined) rather than a model per group. Pairs with a single month repeat that value;
a negative projection is floored at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.functions.rounding import round_half_even

PAIR = ["sku", "uom_norm"]


def month_index(month_col):
    """Months since year 0 of a 'yyyy-MM' text, so consecutive months differ by 1."""
    return F.substring(month_col, 1, 4).cast("int") * 12 + F.substring(month_col, 6, 2).cast("int") - 1


def monthly_sales_forecast(monthly: DataFrame) -> DataFrame:
    """(sku, uom_norm, forecast_month, forecast, months, slope) from ``monthly_sales`` rows."""
    # The last month present is one scalar; it becomes a literal of the plan. Month indexes are
    # taken relative to it so the closed-form sums stay small and well conditioned.
    last = monthly.agg(F.max(month_index(F.col("month")))).first()[0] or 0
    series = monthly.select(
        *PAIR,
        (month_index(F.col("month")) - F.lit(last)).alias("x"),
        F.col("total_sales").cast("double").alias("y"),
    )
    sums = series.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    n = F.col("months").cast("double")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = sums.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / n)
    joined = fitted.withColumn("_target", F.lit(last + 1))
    value = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.lit(1.0))
    year = F.floor(F.col("_target") / 12).cast("int")
    month = (F.col("_target") % 12 + 1).cast("int")
    return joined.select(
        *PAIR,
        F.format_string("%04d-%02d", year, month).alias("forecast_month"),
        round_half_even(value, 2).alias("forecast"),
        "months",
        round_half_even(F.col("slope"), 4).alias("slope"),
    )

