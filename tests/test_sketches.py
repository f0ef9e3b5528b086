"""Approximate statistics against brute-force exact answers on the test tables."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from cartonwise import jobs
from cartonwise.operators.carriers import fedex_tracking


def test_quartile_sketch_meets_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    history = jobs.parcel_history(spark, folder).collect()
    values = defaultdict(list)
    for r in history:
        for m in ("weight", "height", "length", "width"):
            if r[m] is not None:
                values[(r.sku, r.uom_norm, m)].append(r[m])
    got = jobs.approx_measure_quartiles(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        xs = values[(r.sku, r.uom_norm, r.measure)]
        n = len(xs)
        assert r.n == n
        slack = 0 if n <= 50 else 0.01 * n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in xs
            below = sum(1 for x in xs if x < v)
            above = sum(1 for x in xs if x > v)
            assert below <= q * n + slack and above <= (1 - q) * n + slack


def week(col):
    return F.date_trunc("week", col).cast("date")


def test_weekly_parcel_counts_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    fedex = spark.read.parquet(f"{folder}/fedex_invoices.parquet")
    ups = spark.read.parquet(f"{folder}/ups_invoices.parquet")
    usps = spark.read.parquet(f"{folder}/usps_monthly.parquet").unionByName(spark.read.parquet(f"{folder}/usps_weekly.parquet"))
    exact = (
        fedex.select(F.lit("fedex").alias("carrier"), week(F.col("invoice_date")).alias("week_start"), fedex_tracking(fedex).alias("k"))
        .unionByName(ups.select(F.lit("ups").alias("carrier"), week(F.col("invoice_date")).alias("week_start"), F.col("tracking").alias("k")))
        .unionByName(usps.select(F.lit("usps").alias("carrier"), week(F.col("postmark_ts")).alias("week_start"),
                                 F.regexp_replace("tracking", "'", "").alias("k")))
        .filter(F.col("k").isNotNull())
        .groupBy("carrier", "week_start").agg(F.count_distinct("k").alias("exact"))
    )
    rows = jobs.approx_weekly_parcels(spark, folder).join(exact, ["carrier", "week_start"], "full_outer").collect()
    for r in rows:
        assert r.parcels is not None and r.exact is not None
        assert abs(r.parcels - r.exact) <= max(1, 0.05 * r.exact)
